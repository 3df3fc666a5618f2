"""Count byte-level BPE tokens without materialising the token sequence.

Text is split into pre-tokens using the tokenizer's pattern. Each pre-token starts as a linked list
of single-byte symbols, and a heap selects the lowest-ranked adjacent pair until no merges remain.
The token count is the byte count minus the merge count, in O(n log n) even for very long words.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lossledger.llm.documents import prepare_texts_for_arrow
from lossledger.llm.words import slice_text_batches, encode_utf8

# Byte-level BPE pre-tokenization pattern, with placeholders for the letter, number and whitespace
# character classes. Merges never cross pre-token boundaries.
PRETOKEN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Maximum number of pre-token counts cached per task.
PRETOKEN_CACHE_SIZE = 2**19

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\0-{chr(_MAX_BMP_CODE_POINT)}]")


@dataclass(frozen=True)
class BytePairModel:
    """The merge ranks and special tokens of a byte-level BPE tokenizer."""

    ranks: Mapping[tuple[bytes, bytes], int]
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> BytePairModel:
        """Read a ``tokenizers`` JSON file from ``directory``, by default ``$TOKENIZER_DIR``.

        Raises ``ValueError`` for anything but plain byte-level BPE, as the counts would be wrong.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        config = json.loads(path.read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _byte_level_mapping()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        ranks = {
            tuple(
                symbol.translate(byte_decoder).encode("latin-1") for symbol in pair
            ): rank
            for rank, pair in enumerate(pairs)
        }
        return cls(ranks, tuple(token["content"] for token in config["added_tokens"]))

    def count_piece(self, pretoken: str) -> int:
        """Return the number of tokens in ``pretoken`` after applying all merges."""
        data, get_rank = pretoken.encode(), self.ranks.get
        n = len(data)
        # The trailing empty symbol is a sentinel that never merges. At index -1, it also precedes
        # the first symbol.
        symbols = [data[i : i + 1] for i in range(n + 1)]
        next_index = list(range(1, n + 2))
        prev_index = list(range(-1, n))
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = b""
            previous = prev_index[left]
            following = next_index[right]
            next_index[left], prev_index[following] = following, left
            n -= 1
            if (rank := get_rank((symbols[previous], merged))) is not None:
                heappush(heap, (rank, previous))
            if (rank := get_rank((merged, symbols[following]))) is not None:
                heappush(heap, (rank, left))
        return n


def count_tokens(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    No BOS or EOS token is added, and each special token in a text counts as one token.
    Null and empty texts count as 0. Invalid UTF-8 is tokenized as the replacement character.
    """
    longest_first = sorted(model.special_tokens, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
    # Character classes within the Basic Multilingual Plane compile to bitmaps and match much faster.
    bmp_pattern = _compile_pretoken_pattern(_MAX_BMP_CODE_POINT)
    full_pattern = _compile_pretoken_pattern(sys.maxunicode)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = lru_cache(PRETOKEN_CACHE_SIZE)(model.count_piece)

        def count_text_tokens(data: bytes) -> int:
            text = data.decode(errors="replace")
            pattern = full_pattern if _NON_BMP_PATTERN.search(text) else bmp_pattern
            parts = special_pattern.split(text)
            return (
                len(parts)
                - 1
                + sum(sum(map(cached_count, pattern.findall(p))) for p in parts)
            )

        for batch in slice_text_batches(batches):
            texts = encode_utf8(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "n_tokens": pa.array(map(count_text_tokens, texts), pa.int64()),
                }
            )

    texts_df = prepare_texts_for_arrow(docs).select("doc_id", "text")
    return texts_df.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


@cache
def _compile_pretoken_pattern(last: int) -> re.Pattern:
    """Compile ``PRETOKEN_TEMPLATE`` for code points up to and including ``last``.

    Character classes vary by Unicode version, so they are derived from ``tokenizers`` itself.
    """
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, last + 1))))

    def expand_class(char_class: str) -> str:
        runs = Split(Regex(f"[^{char_class}]+"), "removed").pre_tokenize_str(characters)
        return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    classes = {
        key: expand_class(char_class) for key, char_class in CHARACTER_CLASSES.items()
    }
    return re.compile(PRETOKEN_TEMPLATE.format_map(classes))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_level_mapping() -> dict[int, int]:
    """Map code points from 256 up back to the space and non-printable Latin-1 bytes they encode."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(remapped_bytes, 256))
