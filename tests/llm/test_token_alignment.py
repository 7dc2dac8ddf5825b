"""Alignment of two tokenizers against a plain pairwise comparison of token ranges."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from blogmart.llm import token_alignment

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups")


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_alignment.default_vocabularies()


def plain_alignment(text, byte_tokens, pieces):
    """Counts, groups and links of one text, by comparing every token with every other."""
    if not text:
        return (0, 0, 0, 0, ""), []
    a = byte_tokens.encode(" " + text, add_special_tokens=False)
    a_bytes = [len(byte_level(token)) for token in a.tokens]
    b = pieces.encode(text)
    b_bytes = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    if "".join(pieces.id_to_piece(i) for i in b if not pieces.is_byte(i)).count("▁") != (" " + text).count(" ") or "▁" in text:
        return (0, 0, 0, 0, ""), []

    def ranges(ids, sizes):
        ends = [sum(sizes[:i + 1]) for i in range(len(ids))]
        return [(end - size, end, i) for end, size, i in zip(ends, sizes, ids)]
    a_ranges, b_ranges = ranges(a.ids, a_bytes), ranges(b, b_bytes)
    links = [(x[2], y[2]) for x in a_ranges for y in b_ranges if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in a_ranges} & {y[1] for y in b_ranges})
    groups = [[[x[2] for x in side if low < x[1] <= high] for side in (a_ranges, b_ranges)]
              for low, high in zip([0, *cuts], cuts)]
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return (len(a.ids), len(b), len(cuts), len(links), written), links


_BYTES = {}


def byte_level(token):
    """The bytes of a byte-level token, one for each of its characters."""
    if not _BYTES:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        _BYTES.update({chr(b): b for b in shown})
        _BYTES.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))})
    return bytes(_BYTES[c] for c in token)


TEXTS = [
    "Tokenizers cut differently: antidisestablishmentarianism, naïve café, 12345.67!",
    "  two  spaces\tand a tab\n\nnew lines  ", "日本語のテキスト 🙂🙃 и русский", "<|endoftext|> <s> <unk> <0x41>",
    "▁ a marked space", "", None, "a", " ", "the cat and the hat and the cat", "the cat and the hat and the cat",
    "Zażółć gęślą jaźń " * 300,
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    byte_tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_tokens.encode_special_tokens = True
    assert isinstance(byte_tokens.decoder, ByteLevel)
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = [plain_alignment(text, byte_tokens, pieces) for text in TEXTS]
    counts = Counter(link for _, links in found for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(*row, sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
            for row, links in found]


def test_alignment_equals_a_pairwise_comparison(spark, vocabularies, expected):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)],
                                 "doc_id bigint, text string, n_links string").repartition(3)
    rows = token_alignment.align_tokenizers(docs, vocabularies).orderBy("doc_id").collect()
    assert [tuple(row[c] for c in (*COLUMNS, "n_best", "count_sum")) for row in rows] == expected


@pytest.mark.parametrize("frequent", [0, 20])
def test_links_beyond_the_broadcast_ones_count_alike(spark, vocabularies, expected, frequent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    encoded = token_alignment.encode_twice(docs, vocabularies)
    scores = token_alignment.link_scores(encoded, vocabularies, frequent)
    rows = encoded.join(scores, "row").orderBy("doc_id").collect()
    assert [(row.n_best, row.count_sum) for row in rows] == [row[-2:] for row in expected]


def test_rows_without_ids_repeated_rows_and_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, "one text"), (None, None)],
                                 "doc_id bigint, text string")
    rows = token_alignment.align_tokenizers(docs, vocabularies).collect()
    assert sorted((row.n_links, row.count_sum) for row in rows) == [(0, 0), *[(2, 6)] * 3]
    assert token_alignment.align_tokenizers(docs.limit(0), vocabularies).count() == 0


def test_long_texts_are_cut_where_neither_tokenizer_notices(vocabularies):
    text = "all these words, again and again. " * 40_000
    pieces = token_alignment.Pieces(vocabularies.pieces)
    assert pieces.encode(text).tolist() == pieces.model.encode(text)
