"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Three transducers are composed with the input:

* the *normaliser* applies the character map, escapes spaces, adds the dummy prefix and collapses
  repeated spaces;
* the *lexicon* has an arc for each piece, weighted by its negated score, and a fallback arc that
  encodes any other character as bytes;
* the *merge filter* tracks the previous piece and rejects any piece that could never follow it in
  byte-pair encoding (BPE). For a unigram model it accepts everything.

The encoding is the shortest path in the tropical semiring. For BPE, weights alone cannot reproduce
the model's canonical segmentation, but a segmentation is canonical if and only if all its adjacent
pairs are (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), which the filter
checks.

Composition is lazy: each arc is built on first use and then cached.
"""

import math
from collections.abc import Callable

import numpy as np

from daybook.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from daybook.llm.batches import Texts
from daybook.llm.character_map import CharacterMap
from daybook.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from daybook.llm.tokens import code_points

SPACE_MARK = "▁"

_START, _IN_TEXT, _AFTER_SPACE = range(3)
# Score penalty for an unknown character relative to the rarest piece, matching SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Segments up to this length use the vectorised search. Longer ones are too rare to benefit.
_MAX_LOCKSTEP_LENGTH = 48
_ARC_BITS = 21


class _TransitionCache:
    """A fixed-size cache for a function of (state, label)."""

    def __init__(self, function: Callable[[int, int], int]):
        self.function = function
        self.keys = None
        self.values = None

    def many(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if self.keys is None:
            self.keys = np.full(1 << _ARC_BITS, -1)
            self.values = np.zeros(1 << _ARC_BITS, np.int32)
        keys = states.astype(np.int64) << 32 | labels
        slots = (keys * 0x61C8864680B583EB >> 64 - _ARC_BITS) + (1 << _ARC_BITS - 1)
        values = self.values.take(slots)
        if len(misses := np.flatnonzero(self.keys.take(slots) != keys)):
            new_keys, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            computed = np.array(
                [self.function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            values[misses] = computed[inverse]
            write_slots, idx = np.unique(slots[misses[first_idx]], return_index=True)
            self.keys[write_slots], self.values[write_slots] = (
                new_keys[idx],
                computed[idx],
            )
        return values


class _Normaliser:
    """Emits `marks[state, is_space]` space marks, then the input character unless it is a space."""

    def __init__(self, model: PieceModel):
        prefix = int(model.dummy_prefix)
        self.squeezes = model.squeeze_spaces
        collapse = {_START: (prefix, 0), _IN_TEXT: (0, 0), _AFTER_SPACE: (1, 0)}
        preserve = {
            _START: (prefix, prefix + 1),
            _IN_TEXT: (0, 1),
            _AFTER_SPACE: (0, 1),
        }
        self.marks = np.array(
            list((collapse if self.squeezes else preserve).values()), np.int8
        )
        self.mapped = (
            CharacterMap(model.character_map).apply if model.character_map else str
        )

    def run(self, texts: Texts) -> RaggedArray:
        # Leading and trailing spaces are self-loops with no output on the start and final states.
        trim = (
            (lambda text: text.lstrip(" ").rstrip(" " + SPACE_MARK))
            if self.squeezes
            else str
        )
        texts = [trim(self.mapped(text or "")) for text in texts]
        inputs = RaggedArray(
            code_points("".join(texts)),
            lengths_to_offsets([len(text) for text in texts]),
        )
        is_space = inputs.values == ord(" ")
        states = np.where(
            np.roll(is_space, 1), np.int8(_AFTER_SPACE), np.int8(_IN_TEXT)
        )
        states[inputs.offsets[:-1][inputs.lengths > 0]] = _START
        ends = lengths_to_offsets(self.marks.take(2 * states + is_space) + ~is_space)
        output = np.full(ends[-1], ord(SPACE_MARK), np.uint32)
        output[ends[1:][~is_space] - 1] = inputs.values[~is_space]
        return RaggedArray(output, ends[inputs.offsets])


class _Lexicon:
    """An Aho-Corasick-style matcher whose state is the longest input suffix in the piece trie.

    The arcs that end in a state form a linked list: its `longest` piece, then each `shorter` one,
    terminated by -1. The unknown piece represents the fallback arc.
    """

    def __init__(self, model: PieceModel):
        self.texts = [
            piece.text if piece.kind == NORMAL else "" for piece in model.pieces
        ]
        self.ids = {text: piece_id for piece_id, text in enumerate(self.texts) if text}
        self.fallback = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self.weights = -np.array([piece.score for piece in model.pieces])
        self.weights[self.fallback] = (
            self.weights[list(self.ids.values())].max() + _UNKNOWN_PENALTY
        )
        self.lengths = np.array([len(text) or 1 for text in self.texts], np.int32)

        self.prefixes = sorted(
            {text[:end] for text in self.ids for end in range(len(text) + 1)}
        )
        self.states = {prefix: state for state, prefix in enumerate(self.prefixes)}
        self.pairs = {prefix[-2:] for prefix in self.prefixes}
        self.longest = np.array(
            [self._ending(prefix) for prefix in self.prefixes], np.int32
        )
        suffix_links = [
            self._ending(text[1:]) if len(text) > 1 else -1 for text in self.texts
        ]
        self.shorter = np.array(suffix_links, np.int32)

    def step(self, state: int, code: int) -> int:
        suffix = self.prefixes[state] + chr(code)
        while suffix not in self.states:
            suffix = suffix[1:]
        return self.states[suffix]

    def joins(self, code: int, next_code: int) -> bool:
        """Return whether any piece contains this character bigram."""
        return chr(code) + chr(next_code) in self.pairs

    def _ending(self, text: str) -> int:
        while text and text not in self.ids:
            text = text[1:]
        return self.ids.get(text, self.fallback)


class _MergeFilter:
    """Validates adjacent pieces against BPE merge order: lowest weight first, leftmost on ties."""

    def __init__(self, lexicon: _Lexicon):
        self.texts, self.histories = lexicon.texts, {}
        self.weights = {
            text: float(lexicon.weights[piece]) for text, piece in lexicon.ids.items()
        }

    def allows(self, left: int, right: int) -> bool:
        """Return whether both pieces are fully formed before any merge crosses their boundary."""
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history[-1][0] != self.texts[right]:
            return False
        i = j = 0
        while self.texts[left] and self.texts[right]:
            (_, suffix, left_weight), (prefix, _, right_weight) = (
                left_history[i],
                right_history[j],
            )
            boundary_weight = self.weights.get(suffix + prefix, math.inf)
            if boundary_weight < left_weight and boundary_weight <= right_weight:
                return False
            if left_weight == right_weight == math.inf:
                break
            i, j = (i + 1, j) if left_weight <= right_weight else (i, j + 1)
        return True

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge weight) for each merge step of a piece."""
        if piece not in self.histories:
            parts = list(self.texts[piece]) or [""]
            history = []
            while not history or history[-1][2] < math.inf:
                pair_weights = [
                    self.weights.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
                ]
                weight, i = min(zip([*pair_weights, math.inf], range(len(parts))))
                history.append((parts[0], parts[-1], weight))
                parts[i : i + 2] = ["".join(parts[i : i + 2])]
            self.histories[piece] = history
        return self.histories[piece]


class Transducer:
    """The composed transducer. The state it caches between inputs is bounded in size."""

    def __init__(self, model: PieceModel):
        self.normaliser = _Normaliser(model)
        self.lexicon = _Lexicon(model)
        self.filtered = model.by_merges
        allows = (
            _MergeFilter(self.lexicon).allows
            if self.filtered
            else lambda left, right: True
        )
        self.steps, self.joins = _TransitionCache(self.lexicon.step), _TransitionCache(
            self.lexicon.joins
        )
        self.allows = _TransitionCache(allows)
        self.bytes = {
            int(piece.text.strip("<>"), 16): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }

    def encode(self, texts: Texts) -> RaggedArray:
        """Encode each text as the piece ids on its shortest path.

        Every path passes through the boundaries that no piece can span, so the segments between
        them are searched independently. One path per position is enough, since the merge filter,
        if used, allows only one path to end there.
        """
        codes, offsets = self.normaliser.run(texts)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = self.joins.many(codes[:-1], codes[1:]) == 0
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)

        path = np.full(len(codes), -1, np.int32)
        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        self._search_together(
            codes, starts[is_short], lengths[is_short].astype(np.int8), path
        )
        for start, end in zip(starts[~is_short], bounds[1:][~is_short]):
            self._search_alone(codes[start:end].tolist(), path[start:end])
        return self._written(RaggedArray(codes, offsets), path)

    def _search_together(self, codes, starts, lengths, path) -> None:
        """Run a vectorised Viterbi search, writing piece ids to `path` at their start offsets."""
        lexicon = self.lexicon
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        nodes = lengths_to_offsets(lengths + 1)
        costs = np.full(nodes[-1], np.inf)
        last_piece = np.full(nodes[-1], lexicon.fallback, np.int32)
        costs[nodes[:-1]] = 0
        states = np.zeros(len(starts), np.int32)
        for position in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > position)
            states = self.steps.many(
                states[:num_active], codes.take(starts[:num_active] + position)
            )
            ends = nodes[:num_active] + (position + 1)
            pieces = lexicon.longest.take(states)
            while len(ends):
                origins = ends - lexicon.lengths.take(pieces)
                new_costs = costs.take(origins) + lexicon.weights.take(pieces)
                is_allowed = self.allows.many(last_piece.take(origins), pieces) > 0
                better = np.flatnonzero(is_allowed & (new_costs < costs.take(ends)))
                costs[ends[better]], last_piece[ends[better]] = (
                    new_costs[better],
                    pieces[better],
                )
                pieces = lexicon.shorter.take(pieces)
                pending = np.flatnonzero((pieces >= 0) & ~(is_allowed & self.filtered))
                ends, pieces = ends[pending], pieces[pending]

        nodes = nodes[:-1]
        remaining = lengths.astype(np.int32)
        while len(remaining):
            pieces = last_piece.take(nodes + remaining)
            remaining = remaining - lexicon.lengths.take(pieces)
            path[starts + remaining] = pieces
            pending = np.flatnonzero(remaining)
            starts = starts[pending]
            nodes = nodes[pending]
            remaining = remaining[pending]

    def _search_alone(self, codes: list[int], path: np.ndarray) -> None:
        """Run a scalar Viterbi search over one long segment."""
        lexicon = self.lexicon
        state = 0
        costs = [0.0]
        last_piece = [self.lexicon.fallback]
        for code in codes:
            state = lexicon.step(state, code)
            piece = lexicon.longest.item(state)
            best_cost = math.inf
            best_piece = -1
            while piece >= 0 and not (self.filtered and best_piece >= 0):
                origin = -lexicon.lengths.item(piece)
                new_cost = costs[origin] + lexicon.weights.item(piece)
                if new_cost < best_cost and self.allows.function(
                    last_piece[origin], piece
                ):
                    best_cost, best_piece = new_cost, piece
                piece = lexicon.shorter.item(piece)
            costs.append(best_cost)
            last_piece.append(best_piece)

        remaining = len(codes)
        while remaining:
            piece = last_piece[remaining]
            remaining -= lexicon.lengths.item(piece)
            path[remaining] = piece

    def _written(self, inputs: RaggedArray, path: np.ndarray) -> RaggedArray:
        """Convert the path to output ids. Without byte fallback, consecutive unknowns collapse."""
        positions = np.flatnonzero(path >= 0)
        pieces = path[positions]
        fallbacks = np.flatnonzero(pieces == self.lexicon.fallback)
        counts, encoded = np.ones(len(pieces), np.int8), []
        if self.bytes:
            encoded = [
                chr(code).encode()
                for code in inputs.values[positions[fallbacks]].tolist()
            ]
            counts[fallbacks] = [len(char_bytes) for char_bytes in encoded]
        else:
            repeats = fallbacks[1:][np.diff(fallbacks) == 1]
            counts[repeats[~np.isin(positions[repeats], inputs.offsets)]] = 0
        ids = np.repeat(pieces, counts)
        offsets = lengths_to_offsets(counts)
        if encoded:
            byte_ids = [self.bytes[byte] for byte in b"".join(encoded)]
            ids[concat_ranges(offsets[fallbacks], counts[fallbacks])] = byte_ids
        return RaggedArray(ids, offsets[np.searchsorted(positions, inputs.offsets)])
