"""Collocations against plain counting, alignments against the tokenizers' own offsets, toxicity on held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodgelens.llm import alignment, bpe, collocations, queries, toxicity

COLLOCATION_COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted_collocations(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """All phrases counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = set()
        for p, n in candidates.items():
            for k in range(2, len(p)):
                covered |= {p[i:i + k] for i in range(len(p) - k + 1) if 100 * n >= 80 * f[p[i:i + k]]}
        scored = []
        for p in candidates.keys() - covered:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(result)


def test_collocations_equal_plain_counts(spark):
    """The texts are made up for the test: few words, so that phrases repeat, overlap and tie."""
    draw = random.Random(5)
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", " \x0b"]
    rows = [("".join(draw.choice(["the", "The", "old", "sea", "a", "port", "é É", "of"]) + draw.choice(marks)
                     for _ in range(draw.randint(0, 60))), draw.choice(["en", "vi", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), ("a a a a a a a " * 40, "vi"), ("once only", "xx"), (None, None)] + 3 * [rows[0]]
    docs = spark.createDataFrame([(i % 300, *r, i) for i, r in enumerate(rows)], "doc_id long, text string, lang string, n long")
    for least, top in ((30, 2000), (3, 25)):
        found = sorted(map(tuple, collocations.collocations(docs, least=least, top=top).select(*COLLOCATION_COLUMNS).collect()))
        assert found == counted_collocations(rows, least, top) and found


def test_collocations_of_the_documents_equal_plain_counts(spark, tables_dir):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang").collect()]
    found = sorted(map(tuple, queries.word_collocations(spark, tables_dir).collect()))
    assert found == counted_collocations(rows, 30, 2000) and found


def test_counts_beyond_64_bits(spark):
    phrases = spark.createDataFrame([("en", "a b", 2, 3 * 10**17), ("en", "a b c", 3, 24 * 10**16)],
                                    "lang string, phrase string, size int, n long")
    assert [r.phrase for r in collocations.unfolded(phrases).collect()] == ["a b c"]


@pytest.fixture(scope="module")
def tokenizer_files():
    return bpe.read_spec(queries.tokenizer_file()), alignment.read_model(queries.piece_file())


def aligned_by_offsets(texts: list[str | None]) -> list[tuple]:
    """The alignment byte by byte in plain Python, with both libraries' own encoders."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(queries.tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.piece_file())
    alphabet = bpe.byte_alphabet()
    rows = []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := second.id_to_piece(i)) else p.replace("▁", " ").encode())
             for i in second.encode(text or "")]
        spoken = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != spoken or b"".join(t for _, t in b) != spoken:
            a = b = []
        owner_a, owner_b = ([k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        groups, left, right = [], [], []
        for at in range(len(owner_a)):
            last_a = at + 1 == len(owner_a) or owner_a[at + 1] != owner_a[at]
            last_b = at + 1 == len(owner_b) or owner_b[at + 1] != owner_b[at]
            left += [str(a[owner_a[at]][0])] * last_a
            right += [str(b[owner_b[at]][0])] * last_b
            if last_a and last_b:
                groups.append(",".join(left) + "|" + ",".join(right))
                left, right = [], []
        rows.append((len(a), len(b), groups, links))
    documents = Counter(link for *_, links in rows for link in set(links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(n_a, n_b, len(groups), len(links), sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n", "<|endoftext|> and <s> or </s> <unk>", "Đà Nẵng 🏖️ 12.5m²", "x" * 5000, "▁ mark",
             "\x00\x01", "ﬁne ﬁne", "é", "العربية 中文字符", "\r\n\t", "word " * 300]


@pytest.mark.parametrize("frequent", [2_000_000, 20, 0])
def test_alignment_equals_offsets(spark, tokenizer_files, small_tables_dir, frequent):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, links long")
    found = alignment.link_support(alignment.align(docs, *tokenizer_files), alignment.vocabulary_size(tokenizer_files[1]), frequent)
    rows = [tuple(r[c] for c in COLUMNS) for r in found.orderBy("doc_id").collect()]
    assert rows == aligned_by_offsets(texts)


def test_stretches_cover_all_tokens_in_order():
    draw = np.random.default_rng(3)
    for size in (1, 2, 7, 60, 400):
        for share in (0.0, 0.3, 0.9, 1.0):
            both = np.cumsum(draw.integers(1, 5, size))
            cut = lambda: np.append(both[:-1][draw.random(size - 1) < share], both[-1]).astype(np.uint32)
            a, b = cut(), cut()
            i = j = groups = links = 0
            for a0, a1, b0, b1, pairs in alignment.stretches(a, b):
                assert (a0, b0) == (i, j) and a[a1 - 1] == b[b1 - 1]
                i, j = a1, b1
                groups += a1 - a0 if pairs is None else 1
                links += a1 - a0 if pairs is None else len(pairs)
            assert (i, j) == (len(a), len(b))
            assert groups == len(np.intersect1d(a, b)) and links == len(np.union1d(a, b))


def test_toxicity_finds_held_out_rows(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.document_toxicity(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out").toPandas()
    hits = ((scored.predicted == 1) & (scored.toxic == 1)).sum()
    assert hits >= 0.85 * (scored.toxic == 1).sum()
    assert hits >= 0.9 * (scored.predicted == 1).sum()
    assert scored.score.between(0, 1).all()


def test_toxicity_with_odd_rows(spark):
    """The texts are made up for the test."""
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 0), (None, "a b c", 0), (3, "You are a worthless idiot", 1),
                                  (4, "Quiet rooms by the sea", 0)], "doc_id long, text string, score int")
    for labels in ([], [(3, 1), (3, 1), (4, 0), (None, 1), (1, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(docs, model).count() == 6
        assert toxicity.score(docs.limit(0), model).isEmpty()
    assert toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).score("You idiot, you moron") > 0.5


def test_label_model_discounts_voters_that_repeat_each_other():
    """Made-up votes: voter 1 repeats voter 0, voter 2 is as accurate and independent."""
    draw = np.random.default_rng(1)
    truth = (draw.random(6000) < 0.3).astype(int)
    vote = lambda: (draw.random(6000) < np.where(truth == 1, 0.6, 0.1)).astype(np.uint8)
    first, other = vote(), vote()
    votes = np.stack([first, first, other], 1)
    model = toxicity.fit_label_model(votes, truth)
    repeated, independent = model.posterior(np.array([[1, 1, 0], [1, 0, 1]], np.uint8)[[0]])[0], \
        model.posterior(np.array([[1, 1, 1]], np.uint8))[0]
    exact = lambda n: 0.3 * 0.6 ** n / (0.3 * 0.6 ** n + 0.7 * 0.1 ** n)
    assert abs(repeated - exact(1)) < 0.06 and abs(independent - exact(2)) < 0.04


def test_collocations_and_alignment_of_an_empty_table(spark, tokenizer_files):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).isEmpty()
    assert alignment.link_support(alignment.align(docs, *tokenizer_files), 32000).isEmpty()
