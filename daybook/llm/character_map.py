"""Deterministic transducer for SentencePiece normalization rules, such as NFKC."""

import re
import struct

import numpy as np

_BYTES = np.arange(1, 256, dtype=np.int32)


class CharacterMap:
    """Longest-match text normalizer, built from the double-array trie stored in a model.

    Each trie unit encodes its incoming byte label, a flag marking the end of a rule, and the offset
    of its children. The child unit for byte 0 points to the rule's replacement.
    """

    def __init__(self, charsmap: bytes):
        (trie_size,) = struct.unpack_from("<I", charsmap)
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        children = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        labels = (units & 0x800000FF).clip(max=256).astype(np.int16)
        replacements = charsmap[4 + trie_size :]

        self.rules, nodes, paths = {}, np.zeros(1, int), [b""]
        while paths:
            targets = children[nodes, None].astype(np.int32) ^ _BYTES
            parents, arcs = np.nonzero(labels[targets] == _BYTES)
            nodes = targets[parents, arcs]
            paths = [
                paths[p] + bytes([b])
                for p, b in zip(parents.tolist(), _BYTES[arcs].tolist())
            ]
            for terminal in np.flatnonzero(units[nodes] & 0x100).tolist():
                start = units.item(children[nodes[terminal]]) & 0x7FFFFFFF
                replacement = replacements[start : replacements.index(0, start)]
                self.rules[paths[terminal].decode()] = replacement.decode()

        self.longest = max(map(len, self.rules))
        single_chars = "".join(rule for rule in self.rules if len(rule) == 1)
        continuation_chars = "".join({char for rule in self.rules for char in rule[1:]})
        self.touched = re.compile(
            f"(?s).?[{re.escape(single_chars + continuation_chars)}]+"
        )

    def apply(self, text: str) -> str:
        """Normalize `text`, skipping rule lookups for spans where no rule can match."""
        return self.touched.sub(lambda match: self._rewritten(match[0]), text)

    def _rewritten(self, text: str) -> str:
        parts, pos = [], 0
        while pos < len(text):
            prefix = text[pos : pos + self.longest]
            while len(prefix) > 1 and prefix not in self.rules:
                prefix = prefix[:-1]
            parts.append(self.rules.get(prefix, prefix))
            pos += len(prefix)
        return "".join(parts)
