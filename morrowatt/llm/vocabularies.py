"""A common interface to pretrained tokenizers, exposing token ids and the bytes that each id represents.

Vocabulary files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from morrowatt.llm.ragged import Ragged, running_total

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_INNER_SPACE_PATTERN = re.compile(rb"[^\s\xa0] ")
_ENCODE_BATCH_SIZE = 1024


class Encoder:
    """A loaded tokenizer. ``stops_at_spaces`` is true if a word and the space after it always tokenize independently."""

    def __init__(
        self,
        encode: Callable[[Sequence[str]], list[list[int]]],
        token_bytes: list[bytes],
        wordwise: bool,
    ):
        self._encode = encode
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self.stops_at_spaces = wordwise and not any(
            map(_INNER_SPACE_PATTERN.search, token_bytes)
        )

    def ids(self, texts: Sequence[str]) -> Ragged:
        """Encode each text as a row of token ids. Each text must start with a space."""
        chunks = [
            pa.array(self._encode(batch), pa.list_(pa.int32()))
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
        ]
        return Ragged.from_arrow(
            pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        )

    def spells(self, ids: Ragged, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return a mask of the rows whose ids decode to the exact bytes of their text."""
        decoded = pc.binary_join(
            ids.to_arrow(self._spellings.take(ids.values)),
            pa.scalar(b"", pa.large_binary()),
        )
        return pc.equal(decoded, texts).to_numpy(zero_copy_only=False)

    def ends(self, ids: Ragged) -> Ragged:
        """Return each token's end offset in bytes, relative to its text."""
        byte_offsets = running_total(self._lengths[ids.values])
        return Ragged(
            byte_offsets[1:] - ids.spread(byte_offsets[ids.offsets[:-1]]), ids.offsets
        )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE file from the ``tokenizers`` library, or a SentencePiece model that adds a leading space.

    Special tokens are never emitted: their strings are encoded as plain text.
    """

    content: bytes = field(repr=False)
    is_json: bool

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or model file, by default from the directory set by :data:`TOKENIZER_DIR_ENV_VAR`."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
        return cls(path.read_bytes(), path.suffix == ".json")

    def load(self) -> Encoder:
        return (
            _load_byte_level_encoder(self.content)
            if self.is_json
            else _load_sentencepiece_encoder(self.content)
        )


def _load_byte_level_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Visible Latin-1 characters map to their own bytes; code points from 256 upward map to the remaining bytes.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    wordwise = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    return Encoder(encode, token_bytes, wordwise)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=content)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return model.encode([text[1:] for text in texts], num_threads=1)

    return Encoder(
        encode,
        [get_token_bytes(token_id) for token_id in range(model.get_piece_size())],
        wordwise=True,
    )
