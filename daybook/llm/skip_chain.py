"""A skip-chain conditional random field over the tokens of whole documents.

In addition to the linear chain, a skip edge links each capitalised or numeric token to its next
occurrence in the same document, at any distance. Evidence from the context of one mention thus
propagates to the others (Sutton and McCallum, "Collective segmentation and labeling of distant
entities in information extraction", 2004). Skip edges create cycles, so marginals come from loopy
belief propagation. A token has at most four edges, so the cost is linear in document length.

Label 0 is "outside any entity".
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import splitmix64
from daybook.llm.tokens import DIGIT, MARK, UPPER, Tokens

# Edge types. Flipping the lowest bit gives the reverse edge.
_NEXT, _PREVIOUS, _LATER_MENTION, _EARLIER_MENTION = _EDGES = range(4)

# Each template combines token attributes at the given offsets from the current token.
_FEATURE_TEMPLATES = (
    (),
    (("word", 0),),
    (("word", -1),),
    (("word", 1),),
    (("word", -2), ("shape", -1), ("outline", 0)),
    (("word", -3), ("outline", -1), ("outline", 0)),
    (("shape", 0),),
    (("outline", 0),),
    (("outline", -1), ("shape", 0)),
    (("shape", 0), ("outline", 1)),
    (("outline", -2), ("outline", -1), ("outline", 0)),
    (("outline", -1), ("outline", 0), ("outline", 1)),
    (("outline", 0), ("outline", 1), ("outline", 2)),
)
_CONTEXT_RADIUS = 3
_FEATURE_BITS = 18
_MAX_SHAPE_LENGTH = 20

_TOLERANCE = 0.01
_MAX_SWEEPS = 50
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.01
# Prior log potential for two linked mentions having the same label.
_AGREEMENT_WEIGHT = 2.0


@dataclass(frozen=True)
class TokenGraph:
    """`features[f, t]` is a weight row index; `neighbours[e, t]` is a token index or -1."""

    features: np.ndarray
    neighbours: np.ndarray


def build_token_graph(tokens: Tokens) -> TokenGraph:
    words = tokens.hashes(ignore_case=True)
    doc_ids = words.owners
    num_tokens = len(words.values)
    classes = np.bitwise_or.reduceat(tokens.classes, tokens.starts)

    # An outline encodes a symbol's code point, or the character classes of a word and of its first
    # character, plus whether whitespace precedes the token. A shape also encodes the length.
    outlines = classes.astype(np.int64) << 4 | tokens.classes[tokens.starts]
    outlines = np.where(
        classes == MARK, tokens.codes[tokens.starts].astype(np.int64) << 8, outlines
    )
    outlines = outlines << 1 | (tokens.classes[tokens.starts - 1] == 0)
    shapes = outlines << 5 | np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH)
    attrs = {
        "word": words.values,
        "outline": splitmix64(outlines),
        "shape": splitmix64(shapes),
    }

    chained = np.flatnonzero(doc_ids[:-1] == doc_ids[1:])
    mentions = np.flatnonzero(
        (classes & (UPPER | DIGIT) > 0) & (tokens.ends - tokens.starts > 1)
    )
    mentions = mentions[np.argsort(words.values[mentions], kind="stable")]
    earlier, later = mentions[:-1], mentions[1:]
    is_match = (words.values[earlier] == words.values[later]) & (
        doc_ids[earlier] == doc_ids[later]
    )
    earlier = earlier[is_match]
    later = later[is_match]

    neighbours = np.full((len(_EDGES), num_tokens), -1, np.int32)
    neighbours[_NEXT, chained], neighbours[_PREVIOUS, chained + 1] = (
        chained + 1,
        chained,
    )
    neighbours[_LATER_MENTION, earlier], neighbours[_EARLIER_MENTION, later] = (
        later,
        earlier,
    )
    return TokenGraph(_hashed_features(attrs, doc_ids), neighbours)


def _hashed_features(attrs: dict[str, np.ndarray], doc_ids: np.ndarray) -> np.ndarray:
    """Hash each token's features. Zero padding keeps them from crossing document boundaries."""
    positions = np.arange(len(doc_ids)) + _CONTEXT_RADIUS * doc_ids
    width = positions.max(initial=0) + 1
    padded = {name: np.zeros(width + 2 * _CONTEXT_RADIUS, np.uint32) for name in attrs}
    for name, values in attrs.items():
        padded[name][positions + _CONTEXT_RADIUS] = values >> np.uint64(32)

    features = np.empty((len(_FEATURE_TEMPLATES), len(doc_ids)), np.int32)
    for row, seed, template in zip(
        features, splitmix64(np.arange(len(_FEATURE_TEMPLATES))), _FEATURE_TEMPLATES
    ):
        hashes = np.full(width, seed >> np.uint64(32), np.uint32)
        for name, offset in template:
            hashes ^= padded[name][_CONTEXT_RADIUS + offset :][:width]
            hashes *= np.uint32(0x9E3779B1)
        row[:] = (hashes >> np.uint32(32 - _FEATURE_BITS)).take(positions)
    return features


def _softmax(scores: np.ndarray) -> np.ndarray:
    by_label = np.ascontiguousarray(scores.T)
    by_label = np.exp(by_label - by_label.max(axis=0))
    return (by_label / by_label.sum(axis=0)).T


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials: unary per feature and label, and pairwise for chain and skip edges."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def scores(self, graph: TokenGraph) -> np.ndarray:
        """Return the unary log potential for each token and label."""
        return sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in graph.features
        )

    def marginals(self, graph: TokenGraph, scores: np.ndarray) -> np.ndarray:
        return _softmax(scores + self.messages(graph, scores).sum(axis=0))

    def messages(self, graph: TokenGraph, scores: np.ndarray) -> np.ndarray:
        """Run loopy belief propagation and return each token's incoming log messages, by edge.

        Messages are initialised as if every token had the outside label, as nearly all do. A token
        sends messages if its entity probability could change one by more than the tolerance, and
        again whenever an incoming message changes by that much. Convergence is not guaranteed, so
        propagation stops after at most `_MAX_SWEEPS` sweeps.
        """
        potentials = np.exp([self.chain, self.chain.T, self.skip, self.skip.T])
        reverse_potentials = potentials[[edge ^ 1 for edge in _EDGES]]
        initial_messages = np.log(
            reverse_potentials[:, :1] / reverse_potentials[:, :1, :1]
        )
        messages = (graph.neighbours >= 0)[:, :, None] * initial_messages
        entity_probs = 1 - _softmax(scores + messages.sum(axis=0))[:, 0]
        active = np.flatnonzero(
            entity_probs * (potentials / potentials[:, :1]).max() > _TOLERANCE
        )

        for _ in range(_MAX_SWEEPS):
            if not len(active):
                break
            needs_update = np.zeros(len(scores), bool)
            for edge in _EDGES:
                src = active[graph.neighbours[edge, active] >= 0]
                dst = graph.neighbours[edge, src]
                cavity_beliefs = (
                    scores[src] + messages[:, src].sum(axis=0) - messages[edge, src]
                )
                outgoing = np.log(_softmax(cavity_beliefs) @ potentials[edge])
                outgoing -= outgoing[:, :1].copy()
                residuals = np.abs(outgoing - messages[edge ^ 1, dst]).max(axis=1)
                messages[edge ^ 1, dst] = outgoing
                needs_update[dst[residuals > _TOLERANCE]] = True
            active = np.flatnonzero(needs_update)
        return messages


def fit_skip_chain(
    batches: Sequence[tuple[TokenGraph, np.ndarray]], num_labels: int, num_steps: int
) -> SkipChainCRF:
    """Fit the CRF by maximum likelihood, using AdaGrad with gradients from belief propagation."""
    prior = _AGREEMENT_WEIGHT * np.eye(num_labels, dtype=np.float32)
    weights = np.zeros((1 << _FEATURE_BITS, num_labels), np.float32)
    model = SkipChainCRF(weights, np.zeros_like(prior), prior.copy())
    accumulators = SkipChainCRF(
        *(np.ones_like(param) for param in (weights, prior, prior))
    )

    def apply_adagrad(name: str, rows, gradient: np.ndarray, prior_mean=0) -> None:
        params = getattr(model, name)
        sum_squares = getattr(accumulators, name)
        gradient = gradient - _WEIGHT_DECAY * (params[rows] - prior_mean)
        sum_squares[rows] += gradient**2
        params[rows] += _LEARNING_RATE * gradient / np.sqrt(sum_squares[rows])

    unique_features = [
        np.unique(graph.features, return_inverse=True) for graph, _ in batches
    ]
    for step in range(num_steps if batches else 0):
        (graph, labels), (rows, inverse) = (
            batches[step % len(batches)],
            unique_features[step % len(batches)],
        )
        one_hot = np.eye(num_labels, dtype=np.float32)[labels]
        scores = model.scores(graph)
        messages = model.messages(graph, scores)
        beliefs = scores + messages.sum(axis=0)

        errors = one_hot - _softmax(beliefs)
        error_idx = np.flatnonzero(
            errors[np.arange(len(labels)), labels] > _TOLERANCE**2
        )
        gradient = np.zeros((len(rows), num_labels), np.float32)
        np.add.at(gradient, inverse[:, error_idx], errors[None, error_idx])
        chain_grad = _edge_gradient(
            graph, _NEXT, model.chain, beliefs, messages, one_hot
        )
        skip_grad = _edge_gradient(
            graph, _LATER_MENTION, model.skip, beliefs, messages, one_hot
        )
        apply_adagrad("weights", rows, gradient)
        apply_adagrad("chain", ..., chain_grad)
        apply_adagrad("skip", ..., skip_grad + skip_grad.T, prior)
    return model


def _edge_gradient(
    graph, edge, log_potential, beliefs, messages, one_hot
) -> np.ndarray:
    """Return the observed minus the expected count of each label pair along `edge`."""
    src = np.flatnonzero(graph.neighbours[edge] >= 0)
    dst = graph.neighbours[edge, src]
    potential = np.exp(log_potential)
    src_probs = _softmax(beliefs[src] - messages[edge, src])
    dst_probs = _softmax(beliefs[dst] - messages[edge ^ 1, dst])
    src_probs = (
        src_probs / np.einsum("ta,ta->t", src_probs @ potential, dst_probs)[:, None]
    )
    return one_hot[src].T @ one_hot[dst] - potential * (src_probs.T @ dst_probs)
