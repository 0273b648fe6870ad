"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from loanlake.llm.columns import encode_utf8
from loanlake.tasks import flat_map

ID_BYTES = 4

_WORD_CACHE_SIZE = 690_000
_WORD_SEPARATOR = b" ~ "
_PROBE_TEXT = b" Spaced  words,\tdon't\n\nmerge: 12 34 ... \r\n"


class Encoder(dict):
    """Encodes UTF-8 text as little-endian 32-bit token ids using a ``tokenizers`` JSON definition.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In
    that case ids are cached per word, which is several times faster because most words repeat.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._whole(_PROBE_TEXT) == b"".join(
            map(self._whole, _PROBE_TEXT.split())
        )

    @cached_property
    def _mark(self) -> bytes:
        return self._whole(_WORD_SEPARATOR)

    def _whole(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        ids = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[bytes]) -> None:
        """Encode and cache words in one call, joining on a separator and splitting on its id.

        If the separator id also occurs within a word, the split yields too many parts and each
        word is encoded individually instead.
        """
        parts = (
            self._whole(_WORD_SEPARATOR.join(words)).split(self._mark)
            if self._mark
            else []
        )
        if len(parts) != len(words) or any(len(part) % ID_BYTES for part in parts):
            parts = map(self._whole, words)
        self.update(zip(words, parts))

    def encode(self, text: bytes) -> bytes:
        if not self._drops_white_space:
            return self._whole(text)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        words = text.split()
        if uncached_words := set(filterfalse(self.__contains__, words)):
            self._learn(uncached_words)
        return b"".join(map(self.__getitem__, words))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Return one row per tokenized piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Each document is tokenized in full and terminated with ``eos_token_id``, so null or empty text
    yields one token. Only documents longer than ``max_tokens`` are split. ``start`` is the piece's
    token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers. Rows
    with a null or duplicate ``doc_id`` are kept. The tokenizer file is read only on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = struct.pack("<I", eos_token_id)
    max_piece_bytes = max_tokens * ID_BYTES

    def tokenize_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        worker_state = encoder_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        ids = worker_state["encoder"].encode(text) + eos_bytes
        for piece_index, offset in enumerate(range(0, len(ids), max_piece_bytes)):
            piece = ids[offset : offset + max_piece_bytes]
            yield doc_id, piece_index, offset // ID_BYTES, len(piece) // ID_BYTES, piece

    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text"))
    return flat_map(
        texts,
        tokenize_document,
        "doc_id long, piece int, start long, length long, ids binary",
    )
