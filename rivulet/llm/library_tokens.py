"""Token ids of whole texts as the ``tokenizers`` library gives them, at a fraction of its time.

Words repeat, so a worker remembers the ids of each stretch of text between two
places where the tokenizer cuts in any case, and asks the library for new ones only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from rivulet.llm.texts import struct, text_function

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

WHITE = frozenset(chr(i) for i in range(0x3001) if re.match(f"[{WHITE_SPACE}]", chr(i)))

#: Visible characters with the white space before them.
STRETCH = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")

#: New stretches that are encoded as one text.
JOINED = 500

#: Bytes of stretches and ids that one worker remembers; all are dropped when it is full.
CACHE_BYTES = 200_000_000

#: What Python needs for one remembered stretch besides its characters and ids.
ENTRY_BYTES = 180


class LibraryEncoder:
    """Encodes lists of texts; one per Python worker."""

    def __init__(self, tokenizer: Tokenizer, end_id: int | None):
        self.tokenizer, self.known, self.used = tokenizer, {}, 0
        self.end = b"" if end_id is None else np.int32(end_id).tobytes()
        # A byte-level token has one character for each of its bytes.
        self.width = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
        for token, number in tokenizer.get_vocab().items():
            self.width[number] = len(token)
        for number, token in tokenizer.get_added_tokens_decoder().items():
            self.width[number] = len(token.content.encode())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, stretches: set[str]) -> None:
        """Remember the ids of new stretches.

        Those from white space to a visible character are cut apart when they
        stand side by side, so many of them are encoded as one text.
        """
        if self.used > CACHE_BYTES:
            self.known, self.used = {}, 0
        whole, single = [], []
        for stretch in stretches.difference(self.known):
            (whole if stretch[0] in WHITE and stretch[-1] not in WHITE else single).append(stretch)
        parts = [whole[i : i + JOINED] for i in range(0, len(whole), JOINED)]
        for stretches, ids in zip(parts, self._encode(["".join(part) for part in parts])):
            byte = np.cumsum(self.width[ids])
            ends = np.searchsorted(byte, np.cumsum([len(x.encode()) for x in stretches])) + 1
            data, ends = ids.tobytes(), (ends * 4).tolist()
            self.known.update(zip(stretches, map(data.__getitem__, map(slice, [0, *ends], ends))))
            self.used += len(data)
        self.known.update(zip(single, [ids.tobytes() for ids in self._encode(single)]))
        self.used += ENTRY_BYTES * (len(whole) + len(single)) + sum(map(len, whole)) + sum(map(len, single))

    def __call__(self, texts: list[str]) -> pa.StructArray:
        cut = [STRETCH.findall(text) for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        ids = [b"".join([*map(self.known.__getitem__, stretches), self.end]) for stretches in cut]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
        return struct(ids=pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), dtype=np.int32)))


@cache
def _encoder(tokenizer: str, end_id: int | None) -> LibraryEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    return LibraryEncoder(Tokenizer.from_str(tokenizer), end_id)


def encoder(tokenizer_path: str, end_id: int | None = None) -> Callable[[], LibraryEncoder]:
    """What loads, in a Python worker, the function from texts to ids that ``token_ids`` applies.

    The file is read here and travels with the job.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    return lambda: _encoder(tokenizer, end_id)


def token_ids(text: Column | str, tokenizer_path: str, end_id: int | None = None) -> Column:
    """Token ids of a text column, followed by ``end_id`` if one is given.

    The tokenizer must be a byte-level one, which starts a token at every white
    space after a visible character. No other tokens are added; strings of
    control tokens in a text are those tokens, as is the library's default.
    Null counts as empty.
    """
    return text_function("ids array<int>", encoder(tokenizer_path, end_id))(text)["ids"]
