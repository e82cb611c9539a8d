"""Alignment of two vocabularies against a plain version that handles whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from wasteflow.llm import alignment

TEXTS = [
    None, "", " ", "a", "a", "Hello  world\n\nfoo \nbar\tbaz ", "  two leading", "naïve café ﬁn", "a\xa0b c", "x▁y lost",
    "say <|endoftext|> or <s> plainly", "日本語のテキスト と English", "it's they'll 12345 ...!!", "tail \n ", "\x1cpart\x1c of it", "word " * 3000,
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.", "a\n b \n c",
]


def plainly(texts: dict[int, str | None], folder: str) -> dict[int, tuple]:
    """Every text cut as a whole, with byte offsets compared as sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    one, other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    one.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    assert ByteLevel().decode([c for c, byte in alphabet.items() if byte < 128]) == "".join(chr(byte) for byte in alphabet.values() if byte < 128)

    def ends(tokens: list[bytes]) -> list[int]:
        return [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]

    links, groups, sizes = {}, {}, {}
    for i, text in texts.items():
        links[i], groups[i], sizes[i] = [], "", (0, 0)
        if not text:
            continue
        a = one.encode(f" {text[:400]}", add_special_tokens=False).ids if len(text) < 400 else one.encode(f" {text}", add_special_tokens=False).ids
        b = other.encode(text)
        spelled_a = [bytes(alphabet[c] for c in one.id_to_token(x)) for x in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if other.is_byte(x) else p.replace("▁", " ").encode() for x in b for p in [other.id_to_piece(x)]]
        if b"".join(spelled_a) != f" {text}".encode() or b"".join(spelled_b) != f" {text}".encode():
            continue
        ends_a, ends_b = ends(spelled_a), ends(spelled_b)
        common, start, parts = sorted(set(ends_a) & set(ends_b)), 0, []
        at_a, at_b = dict(zip(ends_a, a, strict=True)), dict(zip(ends_b, b, strict=True))
        for end in common if len(text) < 400 else []:
            own = [",".join(str(x) for x, e in zip(ids, es, strict=True) if start < e <= end) for ids, es in ((a, ends_a), (b, ends_b))]
            parts.append("|".join(own))
            start = end
        links[i] = [(at_a[e], at_b[e]) for e in common]
        groups[i], sizes[i] = sha256(";".join(parts).encode()).hexdigest(), (len(a), len(b))
    count = Counter(pair for own in links.values() for pair in own)
    best = {b: max(n for (_, y), n in count.items() if y == b) for _, b in count}
    return {
        i: (*sizes[i], len(own), len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), groups[i])
        for i, own in links.items()
    }


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 4])
def test_same_as_whole_texts(spark, tmp_path, monkeypatch, common_pairs):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    folder = os.environ["TOKENIZER_DIR"]
    texts = dict(enumerate(TEXTS))
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignment(spark, str(tmp_path), folder).collect()}
    expected = plainly(texts, folder)
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert found[i][:6] == row[:6], (i, texts[i])
        if len(texts[i] or "") < 400:
            assert found[i][6] == row[6], (i, texts[i])


def test_no_documents_and_repeated_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    assert alignment.align_documents(spark.createDataFrame([], "doc_id bigint, text string"), *paths).count() == 0
    rows = [(1, "same words", 5), (1, "same words", 5), (None, "same words", 6)]
    found = alignment.align_documents(spark.createDataFrame(rows, "doc_id bigint, text string, copies bigint"), *paths).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {6} and {r.n_links for r in found} == {2}
