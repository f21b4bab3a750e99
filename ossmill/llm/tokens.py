"""Token ids of whole texts, by a byte-level BPE tokenizer file.

Byte-level BPE first cuts a text into words and then encodes each word on its
own, and a space before a visible character always starts a new word. So a
text can be cut at those spaces, each distinct part encoded once, and the ids
put together again. Parts repeat a lot, so the tokenizer sees little of the text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORD_START = re.compile(r" (?=\S)")

#: Parts remembered per Python worker; at about 250 bytes each this bounds the memory.
REMEMBERED_PARTS = 700_000


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens added."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._ids: dict[str, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._opens_part = np.array([(token or "").startswith(space) for token in tokens])

    def _encode(self, text: str) -> np.ndarray:
        encoding = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.asarray(encoding.ids, dtype="<u4")

    def _lookup(self, parts: list[str]) -> list[bytes]:
        known = self._ids
        new = [part for part in parts if part not in known]
        if len(known) + len(new) > REMEMBERED_PARTS:
            known.clear()
            new = parts
        # Parts with one space, in front, are encoded as one text: their ids divide where a token starts with a space.
        plain = [part for part in new if part[:1] == " " and part.count(" ") == 1 and "<|" not in part]
        ids = self._encode("".join(plain))
        starts = np.flatnonzero(self._opens_part[ids])
        if len(starts) == len(plain):
            raw, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
            known.update((part, raw[cuts[k]:cuts[k + 1]]) for k, part in enumerate(plain))
        for part in new:
            if part not in known:
                known[part] = self._encode(part).tobytes()
        return [known[part] for part in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's offset in them (one more than texts). A null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        listed = pc.split_pattern(texts, " ")
        cuts, parts = np.asarray(listed.offsets), listed.flatten()
        cuts = cuts - cuts[0]
        coded = parts.dictionary_encode()
        of = np.asarray(coded.indices).astype(np.int64)
        distinct = [" " + part for part in coded.dictionary.to_pylist()]
        whole: list[str] = []
        drop = np.zeros(len(of), dtype=bool)
        odd = pc.match_substring_regex(texts, r" (\pZ|\s|\x0b|[\x1c-\x1f]|\x{85}|$)").to_numpy(zero_copy_only=False)
        firsts = parts.take(pa.array(cuts[:-1])).to_pylist() if len(of) else []
        for k, first in enumerate(firsts):
            of[cuts[k]] = len(distinct) + len(whole)
            if odd[k]:  # blanks in a row: these belong to one word, so only safe spaces may divide the text
                drop[cuts[k] + 1:cuts[k + 1]] = True
                whole.append(texts[k].as_py())
            else:
                whole.append(first)
        simple = [part for k, part in enumerate(whole) if not odd[k]]
        found = iter(self._lookup(simple))
        pieces = self._lookup(distinct) + [self._encode_odd(part) if odd[k] else next(found) for k, part in enumerate(whole)]
        flat = np.frombuffer(b"".join(pieces), dtype="<u4")
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[of]
        lengths[drop] = 0
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[of] - (ends - lengths), lengths)
        return flat[at], np.concatenate([[0], ends])[cuts]

    def _encode_odd(self, text: str) -> bytes:
        first, *rest = _WORD_START.split(text)
        return b"".join(self._lookup([first] + [" " + part for part in rest]))


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per file and Python process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
