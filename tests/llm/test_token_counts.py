import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lossledger.llm.queries import TOKENIZER
from lossledger.llm.token_counts import BytePairModel, count_tokens
from tests.comparing import collect_multiset
from tests.llm.corpus import create_docs_df, add_clashing_columns, with_edge_case_rows


def test_token_counts_match_tokenizers_library(spark):
    rng = random.Random(1)
    fragments = [
        " the",
        "'s",
        "'LL",
        "ing",
        "aaaa",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "2024",
        "½",
        "==",
    ]
    fragments += ["<|endoftext|>", "<|end", "é", "é", "字", "\U0001f600", " ", " "]
    fragments += [
        chr(code) for code in (0, 0x1C, 0x7F, 0x85, 0xAD, 0x180E, 0x200B, 0xFEFF)
    ]
    fragments += [
        chr(code) for code in (0x88F, 0x1C89, 0x11DE0, 0x1D7D8, 0x20000, 0x323B0)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(2000)]
    rows = with_edge_case_rows(
        [*texts, Path(__file__).read_text("utf-8"), " " * 30_000, "".join(texts)]
    )

    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER))
    )
    encoded = reference_tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, encoded)
    )
    counts_df = count_tokens(
        add_clashing_columns(create_docs_df(spark, rows)), BytePairModel.read(TOKENIZER)
    )
    assert collect_multiset(counts_df) == expected


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    model = BytePairModel(
        {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"a", b"a"): 2, (b"aa", b"a"): 3}
    )
    counts = {
        piece: model.count_piece(piece) for piece in ("", "abc", "aab", "aaa", "aaaa")
    }
    assert counts == {"": 0, "abc": 2, "aab": 2, "aaa": 1, "aaaa": 2}


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.read("word_bpe_49k.json")
