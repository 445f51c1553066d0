import collections
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from traycount.llm.alignment import align_tokenizers
from traycount.llm.queries import vocabulary


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary(file="byte_bpe_50k.json"), vocabulary(file="piece_bpe_32k.model")


def direct_alignment(texts, files):
    """Tokens and groups of each text, by walking over both token lists."""
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    spell_a = lambda i: bytes(byte_of[c] for c in byte_level.id_to_token(i))
    spell_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        a = [(i, spell_a(i)) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, spell_b(i)) for i in pieces.encode(text)] if text else []
        if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        groups, rest_a, rest_b = [], list(a), list(b)
        while rest_a:
            own_a, own_b = [rest_a.pop(0)], [rest_b.pop(0)]
            while (short := sum(len(x) for _, x in own_a) - sum(len(x) for _, x in own_b)) != 0:
                own_a.append(rest_a.pop(0)) if short < 0 else own_b.append(rest_b.pop(0))
            groups.append(([i for i, _ in own_a], [i for i, _ in own_b]))
        out.append((len(a), len(b), groups))
    return out


def test_alignment_equals_a_walk_over_both_lists(spark, files):
    texts = [
        "the cat sat on the mat, the cat", "the the the", None, "", " ", "a▁b", "naïve café 漢字🙂", "<|endoftext|></s><s>", "  two  spaces\n\nand\tlines ",
        "x" * 3000, " " * 12_000 + "end", "the cat", "the cat", "\x00nul",
    ]
    got = align_tokenizers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *files, buckets=5).collect()
    aligned = direct_alignment(texts, files)
    linked = collections.Counter((a[-1], b[-1]) for _, _, groups in aligned for a, b in groups)
    most = collections.Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts)
    for row in got:
        n_a, n_b, groups = aligned[row.doc_id]
        own = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(groups), sum(linked[x] == most[x[1]] for x in own), sum(linked[x] for x in own), written)


def test_no_rows_and_columns_of_other_names(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string, groups int, block int")
    assert align_tokenizers(docs, *files).collect() == []
    one = spark.createDataFrame([(None, "hi", 1, 2)], docs.schema)
    assert [r.n_groups > 0 for r in align_tokenizers(one, *files).collect()] == [True]
