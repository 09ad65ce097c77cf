"""Pretrained tokenizers, loaded once from a vocabulary file and broadcast to the executors."""

import base64
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE rank files expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's pre-tokenizer overflows its stack on a single piece of a million characters.
_MAX_SAFE_TEXT_LENGTH = 500_000


class Encoder(NamedTuple):
    """A tokenizer whose `encode` maps text to token ids below `size` and can run in Spark tasks.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    encode: Callable[[str], list[int]]
    size: int


def load_encoder(spark: SparkSession, vocab_path: str | None = None) -> Encoder:
    """Load a tokenizer from a `.tiktoken`, `.json` or `.model` file on the driver.

    Defaults to a byte-level BPE vocabulary in the directory given by `TOKENIZER_DIR`.
    """
    path = (
        Path(vocab_path)
        if vocab_path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
    )
    loaders = {
        ".tiktoken": _load_tiktoken_encoder,
        ".json": _load_huggingface_encoder,
        ".model": _load_sentencepiece_encoder,
    }
    if path.suffix not in loaders:
        raise ValueError(f"{path} is none of the known kinds {sorted(loaders)}")
    return loaders[path.suffix](spark, path)


def _load_tiktoken_encoder(spark: SparkSession, path: Path) -> Encoder:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def broadcast_encoding(pattern: str):
        encoding = tiktoken.Encoding(
            path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return spark.sparkContext.broadcast(encoding)

    text_encoding_bc = broadcast_encoding(SPLIT_PATTERN)
    piece_encoding_bc = broadcast_encoding(r"(?s).+")

    def encode(text: str) -> list[int]:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return text_encoding_bc.value.encode_ordinary(text)
        pieces = regex.finditer(SPLIT_PATTERN, text)
        return [
            token
            for piece in pieces
            for token in piece_encoding_bc.value.encode_ordinary(piece[0])
        ]

    return Encoder(encode, max(ranks.values()) + 1)


def _load_huggingface_encoder(spark: SparkSession, path: Path) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode(text: str) -> list[int]:
        # Set this on the executor because it is not serialized with the tokenizer.
        tokenizer_bc.value.encode_special_tokens = True
        return tokenizer_bc.value.encode(text, add_special_tokens=False).ids

    return Encoder(encode, tokenizer.get_vocab_size())


def _load_sentencepiece_encoder(spark: SparkSession, path: Path) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    processor_bc = spark.sparkContext.broadcast(processor)
    return Encoder(
        lambda text: processor_bc.value.encode(text), processor.get_piece_size()
    )
