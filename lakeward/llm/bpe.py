"""Backtracking byte-level BPE that produces the same ids as standard pairwise merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair's bytes yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder takes the longest Aho-Corasick match at each
position, falls back to shorter matches while it is incompatible with the previous token, and
backtracks at a dead end. Each position is abandoned at most once, so the running time is linear
even for an arbitrarily long word.
"""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Mapping, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lakeward.llm.arrays import lengths_to_offsets
from lakeward.llm.tasks import Columns, with_computed_columns
from lakeward.llm.texts import Texts
from lakeward.sources import files

DEFAULT_FILE = "byte_bpe_50k.json"

UNICODE_VERSION = "16.0"
"""Defines the letter and number classes. Pinned to keep ids stable across Python versions."""

# The byte-level BPE pre-tokenizer pattern, templated on the letter, number and whitespace classes.
_PRETOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_MAX_CACHE_SIZE = 400_000
_MAX_CACHED_LENGTH = 32
_NO_TOKEN = -1
_ENCODED_SCHEMA = "input_ids array<int>, ids_sha256 string"


class MergeTables:
    """Lookup tables for the backtracking encoder. Tokens are indexed by rank: bytes, then merges.

    Byte strings are stored as Latin-1 text because the automaton operates on strings.
    """

    def __init__(self, merges: Sequence[tuple[str, str]]):
        self.tokens = [chr(byte) for byte in range(256)]
        self._halves: list[tuple[int, int]] = [(_NO_TOKEN, _NO_TOKEN)] * 256
        self._merged: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        for left, right in merges:
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                self._halves.append((ranks[left], ranks[right]))
                ranks[left + right] = self._merged[self._halves[-1]] = len(self.tokens)
                self.tokens.append(left + right)
        self._sizes = [len(token) for token in self.tokens]
        self._next_shorter = [
            _longest_proper_prefix(token, ranks) for token in self.tokens
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()

    def encode(self, pretoken: str) -> list[int]:
        """Encode a pre-token as a list of token ranks."""
        sizes = self._sizes
        # Matches are ordered by end position, so the last one for each start is the longest.
        longest_matches = {
            end + 1 - sizes[token]: token
            for end, token in self._automaton.iter(pretoken)
        }
        tokens, dead_ends = [], set()
        position, token = 0, longest_matches.get(0)
        while token is not None:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= sizes[tokens[-1]]
                token = self._next_shorter[tokens.pop()]
            elif position + sizes[token] in dead_ends or (
                tokens and not self.compatible(tokens[-1], token)
            ):
                token = self._next_shorter[token]
            else:
                tokens.append(token)
                position += sizes[token]
                token = longest_matches.get(position)
        return tokens

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible. Cached lazily, as there are billions of pairs."""
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge has priority."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # When the same merge applies at two positions, the leftmost has priority.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class _EncodingCache(dict):
    """Bounded cache of packed token ids by pre-token. Only short pre-tokens are cached."""

    def __init__(self, merges: MergeTables, ids: Sequence[int]):
        self.merges = merges
        self.ids = ids

    def __missing__(self, pretoken: str) -> bytes:
        ranks = self.merges.encode(pretoken.encode().decode("latin-1"))
        packed_ids = array("i", [self.ids[rank] for rank in ranks]).tobytes()
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            self[pretoken] = packed_ids
        return packed_ids


class Tokenizer:
    """A byte-level BPE tokenizer. Its size depends on the vocabulary file, not the corpus."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: MergeTables,
        special_ids: Mapping[str, int],
        pretoken_patterns: tuple[str, str],
    ):
        self._pieces = _EncodingCache(merges, [ids[token] for token in merges.tokens])
        self._special_ids = dict(special_ids)
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._narrow_pieces, self._any_pieces = map(re.compile, pretoken_patterns)
        bytes_by_id = {
            token_id: token.encode("latin-1") for token, token_id in ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        self._offset_table = Texts.of(
            pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, by default `DEFAULT_FILE` in ``$TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Anything but plain byte-level BPE is rejected.
        """
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
        )
        spec = json.loads(files.read_bytes(spark, path))
        _require_byte_level(spec)
        byte_decoder = _build_byte_alphabet()
        ids = {
            token.translate(byte_decoder): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if " " in merge else merge
            for merge in spec["model"]["merges"]
        )
        merges = MergeTables(
            [(a.translate(byte_decoder), b.translate(byte_decoder)) for a, b in pairs]
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        patterns = _build_pretoken_pattern(spark, 0xFFFF), _build_pretoken_pattern(
            spark, 0x10FFFF
        )
        return cls(ids, merges, special_ids, patterns)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, mapping special token strings to their ids."""
        parts = self._special.split(text)
        parts[0::2] = map(self.encode_ordinary, parts[0::2])
        parts[1::2] = ([self._special_ids[token]] for token in parts[1::2])
        return np.concatenate(parts, dtype=np.int32)

    def encode_ordinary(self, text: str) -> np.ndarray:
        """Encode text as token ids, treating special token strings as ordinary text."""
        # BMP-only character classes compile to a bitmap, which is several times faster.
        pattern = (
            self._any_pieces if _NON_BMP_PATTERN.search(text) else self._narrow_pieces
        )
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, pattern.findall(text))), "i"
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        table = self._offset_table
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(table))
        indices = np.where(in_vocab, flat_ids, 0)
        token_bytes = table.excerpts(
            table.offsets[indices], table.offsets[indices + in_vocab]
        )
        bounds = token_bytes.offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return [
            text.decode(errors="replace")
            for text in token_bytes.slices(bounds[:-1], bounds[1:])
        ]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding ``input_ids`` and their checksum ``ids_sha256``.

    The checksum is over little-endian 32-bit ids. Null or empty text yields no tokens. There is no
    truncation or padding, and no special tokens are added. Each input row, including duplicates,
    produces one output row, so an empty input gives an empty result. The two columns overwrite any
    of the same name, and all others pass through.
    """
    encode = partial(_encode, docs.sparkSession.sparkContext.broadcast(tokenizer))
    return with_computed_columns(docs, encode, _ENCODED_SCHEMA, "text")


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``input_ids`` into ``decoded``, including special tokens. Null decodes to ``''``."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    decode = partial(_decode, broadcast_tokenizer)
    return with_computed_columns(
        df, decode, "decoded string", "input_ids", block_size=1 << 17
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode_texts` and then `decode_tokens` in one Python worker instead of two."""
    round_trip = partial(
        _round_trip, docs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    return with_computed_columns(
        docs,
        round_trip,
        f"{_ENCODED_SCHEMA}, decoded string",
        "text",
        block_size=1 << 18,
    )


def _round_trip(tokenizer: Broadcast, column: pa.Array) -> Columns:
    encoded = _encode(tokenizer, column)
    return {**encoded, **_decode(tokenizer, encoded["input_ids"])}


def _encode(tokenizer: Broadcast, column: pa.Array) -> Columns:
    texts = Texts.of(column).to_arrow().to_pylist()
    ids = [tokenizer.value.encode(text.decode(errors="replace")) for text in texts]
    offsets = lengths_to_offsets([len(token_ids) for token_ids in ids])
    return {
        "input_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
        "ids_sha256": [
            hashlib.sha256(token_ids.astype("<u4")).hexdigest() for token_ids in ids
        ],
    }


def _decode(tokenizer: Broadcast, ids: pa.ListArray) -> Columns:
    return {"decoded": tokenizer.value.decode(ids)}


def _longest_proper_prefix(token: str, ranks: Mapping[str, int]) -> int:
    prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), _NO_TOKEN)


def _build_byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from U+0100 onward to the non-printable bytes they represent."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 256))


def _build_pretoken_pattern(spark: SparkSession, max_code_point: int) -> str:
    """Expand the character classes in `_PRETOKEN_PATTERN` using Spark's bundled Unicode tables."""

    def expand_class(unicode_property: str) -> str:
        set_pattern = f"[[:{unicode_property}:]&[:age={UNICODE_VERSION}:]]"
        unicode_set = spark._jvm.com.ibm.icu.text.UnicodeSet(set_pattern).retain(
            0, max_code_point
        )
        return unicode_set.toPattern(True)[1:-1]

    return _PRETOKEN_PATTERN.format(
        L=expand_class("Letter"),
        N=expand_class("Number"),
        S=expand_class("White_Space"),
    )


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
