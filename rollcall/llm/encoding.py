"""Texts to token ids, remembering the ids of words."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MEMO_WORDS = 1_000_000  # distinct words whose ids one Python worker remembers; beyond that it starts afresh
TRAILING = b".,;:!?%&$#*"
LATIN_LEADS = {bytes([b]) for b in range(0xC3, 0xCA)}  # first bytes of the characters from U+00C0 to U+027F
LETTERS = ["abcdefghijklmnopqrstuvwxyz", "the . quick . brown . fox", "jumps over a lazy dog"]  # on which both ways to encode must agree
DOT_ABOVE = "\u0307"  # joins a capital I to one letter, so texts with it keep their case
JOINED = 50  # new words that the tokenizer reads as one text

_MEMOS: dict[int, dict[bytes, bytes]] = {}


def ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a letter or digit of ASCII or a letter of the Latin blocks behind it."""
    return word[-1:].isalnum() or (word[-2:-1] in LATIN_LEADS and word[-2:].decode().lower().isalpha())


class TextEncoder:
    """Encodes texts to little-endian unsigned ids of ``width`` bytes: two if the vocabulary fits them, else four.

    With a tokenizer that drops white space, the ids of a text are those of its words one after another, so each distinct
    word is encoded once per worker, in lower case if the tokenizer ignores case. With any other tokenizer whole texts are encoded.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.kind = f"<u{self.width}"
        self.memo = _MEMOS.setdefault(hash(model), {})
        parts = self._encode(["to  be\n\tor", "to", "be", "or"])
        self.by_word = parts[0] == b"".join(parts[1:])
        self.folds_case = '"Lowercase"' in json.dumps(json.loads(model).get("normalizer"))
        self.special = {token["content"].encode().lower().decode() for token in json.loads(model).get("added_tokens") or []}
        self.stop = self._encode(["."])[0]
        rules = json.loads(model) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.plain = Tokenizer.from_str(json.dumps(rules)) if self.by_word else self.tokenizer
        if self._encode(LETTERS, self.plain) != self._encode(LETTERS):
            self.plain = self.tokenizer

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        """Ids of each text. ``plain`` skips the rules that change or divide texts, which lower-case words of ASCII letters don't need."""
        return [np.array(e.ids, self.kind).tobytes() for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has. A null text counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_word:
            parts = self._encode(texts.to_pylist())
            return np.frombuffer(b"".join(parts), self.kind), np.array([len(p) // self.width for p in parts], np.int64)
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        if self.folds_case and not pc.any(pc.match_substring(texts, DOT_ABOVE)).as_py():
            folded = pc.ascii_lower(texts)
            # Special tokens are told apart by case, so that a text in capitals must not become one.
            if not any(pc.any(pc.match_substring(folded, token)).as_py() for token in self.special):
                texts = folded
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        line = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.binary()))
        distinct = pc.binary_join(line, b"\n")[0].as_py().split(b"\n")[: len(coded.dictionary)]
        self._learn(set(distinct).difference(self.memo))
        known = [self.memo[w] for w in distinct]
        word = coded.indices.to_numpy()
        ids = np.frombuffer(b"".join(map(known.__getitem__, word.tolist())), self.kind)
        size = np.fromiter(map(len, known), np.int64, len(known)) // self.width
        behind = np.concatenate([[0], np.cumsum(size[word])])
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.diff(behind[ends], prepend=0)

    def _learn(self, words: set[bytes]) -> None:
        """A word that ends in a letter and then punctuation has the ids of both parts."""
        cut = {w: core for w in words if (core := w.rstrip(TRAILING)) != w and ends_in_letter(core)}
        parts = {part for w, core in cut.items() for part in (core, w[len(core) :])} | words.difference(cut)
        new = parts.difference(self.memo)
        dotted = [w for w in new if b"." in w]
        self.memo.update(zip(dotted, self._encode([w.decode() for w in dotted]), strict=True))
        letters = [w for w in new if w.isalpha() and w.islower()]  # of ASCII
        for words, tokenizer in ((letters, self.plain), (list(new.difference(dotted, letters)), self.tokenizer)):
            groups = [words[k : k + JOINED] for k in range(0, len(words), JOINED)]
            for group, ids in zip(groups, self._encode([b" . ".join(g).decode() for g in groups], tokenizer), strict=True):
                self.memo.update(zip(group, self._cut(group, ids), strict=True))
        self.memo.update({w: self.memo[core] + self.memo[w[len(core) :]] for w, core in cut.items()})

    def _cut(self, words: list[bytes], ids: bytes) -> list[bytes]:
        """Ids of each of the words, from those of all words with full stops between them."""
        stops = np.flatnonzero(np.frombuffer(ids, self.kind) == int.from_bytes(self.stop, "little")) * self.width
        if len(stops) != len(words) - 1:  # the tokenizer has another use for the full stop's id
            return self._encode([w.decode() for w in words])
        starts, ends = [0, *(stops + self.width).tolist()], [*stops.tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(starts, ends, strict=True)]
