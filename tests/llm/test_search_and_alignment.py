"""Lexical search, hashed neighbours and token alignment against brute force, on rows built here."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestack.llm import hashed_neighbours, lexical_search, queries, token_alignment

WORDS = "river stone under bright evening quiet market seven letters walking green paper before winter music table".split()
CLASHING = "doc_id long, text string, score long, rank string, terms int, id string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts():
    """Invented documents with copies, ties, odd characters, a long one, and none at all."""
    pick = random.Random(3)
    base = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "\n\n", "Café CAFÉ café", "日本語のテキスト", "don't <|endoftext|> 🙂", "a\x00b\r\n\tc", "a" * 3000, "é ﬁ ½", "7" * 50,
           " ".join(pick.choices(WORDS, k=5000))]
    return base + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "clash", 1, "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows + [rows[3], (None, "river without an id", None, None, None, None)], CLASHING).repartition(4)


def terms(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, k):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders, out = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("blocks", [{}, {"block_terms": 5, "block_postings": 40}])
def test_lexical_search_equals_scoring_everything(spark, docs, blocks):
    items = [(1, "River STONE stone"), (2, None), (3, "nowhere"), (4, "café music table table"), (5, " ".join(WORDS)), (6, "7" * 50), (None, "green paper")]
    table = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    found = lexical_search.best_documents(docs, table, k=7, **blocks)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(rows, items, 7), key=str)


def test_lexical_search_over_empty_tables(docs):
    items = docs.limit(3)
    assert lexical_search.best_documents(docs.where("false"), items, item_col="doc_id").count() == 0
    assert lexical_search.best_documents(docs, items.where("false"), item_col="doc_id").count() == 0


def test_lists_are_read_until_scores_are_final():
    pick = np.random.default_rng(2)
    for size, k in ((1, 3), (40, 3), (3000, 10)):
        lists, scores = [], np.zeros(size, np.int64)
        for _ in range(6):
            places = pick.permutation(size)[:pick.integers(0, size + 1)]
            impacts = np.sort(pick.integers(0, 6, len(places)))[::-1]
            scores[places] += impacts
            lists.append((places, impacts))
        best = np.lexsort((np.arange(size), -scores))[:k]
        got = lexical_search.read_until_final(lists, size, k, depth=2)
        assert [x.tolist() for x in got] == [best[scores[best] > 0].tolist(), scores[best][scores[best] > 0].tolist()]


def made_vectors(n=3000, size=16):
    """Vectors of different lengths around a few centres, and many copies of one."""
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((30, size))
    rows = (centres[pick.integers(0, 30, n)] + 0.4 * pick.standard_normal((n, size))) * pick.uniform(0.6, 1, (n, 1))
    rows[:n // 3] = rows[0]
    return rows.astype(np.float32)


def test_hashed_neighbours_find_most_of_the_nearest(spark):
    vectors = made_vectors()
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    bad = [(9000, None, ""), (9020, [None, 1.0], ""), (9040, [float("nan")], ""), (9060, [0.0] * 16, ""), (9080, [float("inf")], ""), (None, [1.0], ""), rows[5]]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, id string")
    found = defaultdict(list)
    for r in hashed_neighbours.near_vectors(table, F.col("id") % 20 == 0, k=10, bucket_rows=100, block=300).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    for query in range(0, len(exact), 20):
        scores = np.cumsum(exact * exact[query], axis=1)[:, -1]
        others = np.delete(np.arange(len(exact)), query)
        best = others[np.lexsort((others, -scores[others]))[:10]].tolist()
        got = found.pop(query)
        assert [r for r, _, _ in got] == list(range(1, len(got) + 1))
        assert [(-s, i) for _, i, s in got] == sorted((-scores[i], i) for _, i, _ in got)
        hits += len({i for _, i, _ in got} & set(best))
    assert not found
    assert hits >= 0.9 * 10 * len(range(0, len(exact), 20))


def test_hashed_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (20, [1.0]), (3, [1.0, 2.0]), (4, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = hashed_neighbours.near_vectors(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 3, 5.0), (0, 2, 20, 1.0), (0, 3, 4, -1.0), (20, 1, 0, 1.0), (20, 2, 3, 1.0), (20, 3, 4, -1.0)]
    assert hashed_neighbours.near_vectors(table.where("false"), F.col("id") % 20 == 0).count() == 0


def test_scattered_vectors_are_not_compared_once_for_each_table(spark):
    rows = spark.range(20_000).select("id", F.array(*[F.randn(i) for i in range(64)]).alias("v"))
    vectors = np.stack(rows.toPandas()["v"])
    hashes, _ = hashed_neighbours.fit_hashes(rows, k=20, recall=0.95, tables=4, bucket_rows=700, sample_rows=8192, seed=7)
    stored = hashes.buckets(hashes.cells(vectors))
    compared = sum((stored[:, table] == hashes.buckets(np.array([[cells] * stored.shape[1]]))[0, table]).sum()
                   for own in hashes.chances(vectors[:20]) for table, chances in enumerate(own)
                   for cells in hashed_neighbours.visiting_order(chances, hashes.share))
    assert compared <= 20 * len(vectors)


def test_buckets_are_visited_by_falling_chance():
    chances = np.random.default_rng(1).dirichlet(np.ones(hashed_neighbours.CELLS), 3)
    cells = list(hashed_neighbours.visiting_order(chances, 2))
    assert len(cells) == len(set(cells)) == hashed_neighbours.CELLS ** 3
    seen = [math.prod(chances[f, c] for f, c in enumerate(at)) for at in cells]
    assert all(a >= b - 1e-15 for a, b in zip(seen, seen[1:]))


@pytest.mark.parametrize("n, m", [(1, 1), (5, 4000), (700, 900), (4000, 4000)])
def test_gallop_finds_the_first_entry_not_below(n, m):
    pick = np.random.default_rng(n)
    longer = np.unique(pick.integers(0, 9 * m, m))
    ends = np.unique(np.append(pick.integers(0, longer[-1] + 1, n), longer[-1]))
    assert (token_alignment.gallop(ends, longer, lane=7) == np.searchsorted(longer, ends)).all()


def test_links_of_a_large_group_equal_all_its_pairs():
    pick = np.random.default_rng(6)
    a, b = pick.integers(0, 5, 40), pick.integers(0, 7, 50)
    cut_a, cut_b, owners = np.array([2, 33, 39]), np.array([0, 48, 49]), np.array([0, 0, 1])
    want, first = Counter(), (0, 0)
    for i, j, owner in zip(cut_a, cut_b, owners):
        want.update((owner, x * token_alignment.SIDE + y) for x in a[first[0]:i + 1] for y in b[first[1]:j + 1])
        first = i + 1, j + 1
    for most in (1, 100, 10_000):
        owner, pair, times = token_alignment.link_counts(a, b, cut_a, cut_b, owners, most)
        assert dict(zip(zip(owner, pair), times)) == want and len(pair) == len(want)


def aligned(rows):
    """Groups of each document from the two libraries' own ids, and from them all sums."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    decoded = [side.decoded for side in token_alignment.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).sides]
    found, holders = [], Counter()
    for doc_id, text in rows:
        ids = [byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")]
        tokens = [[d[i] for i in own] for d, own in zip(decoded, ids)]
        groups = []
        if text and all(b"".join(t) == f" {text}".encode() for t in tokens):
            left, ends = [0, 0], [0, 0]
            at = [0, 0]
            while at != [len(own) for own in ids]:
                side = int(ends[1] < ends[0])
                ends[side] += len(tokens[side][at[side]])
                at[side] += 1
                if ends[0] == ends[1]:
                    groups.append(tuple(own[start:stop] for own, start, stop in zip(ids, left, at)))
                    left = list(at)
        links = [(a, b) for own, other in groups for a in own for b in other]
        holders.update(set(links))
        found.append((doc_id, groups, links))
    most = Counter()
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    out = []
    for doc_id, groups, links in found:
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out, {(a, b, n, n == most[a]) for (a, b), n in holders.items()}


@pytest.mark.parametrize("sizes", [{}, {"pack_links": 50, "letters": 200}])
def test_alignment_equals_walking_both_token_lists(docs, sizes):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    found, pairs = token_alignment.align_documents(docs, *files, **sizes)
    want, want_pairs = aligned([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert set(map(tuple, pairs.collect())) == want_pairs
    assert token_alignment.align_documents(docs.where("false"), *files)[0].count() == 0


def test_counts_of_pairs_are_not_gathered_by_a_task(docs):
    """Counts of all packs of a task at once would outgrow its memory."""
    found = token_alignment.align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))[0]
    assert "collect_list" not in found._jdf.queryExecution().toString()


def test_queries_return_their_columns(spark, tmp_path):
    """The three whole-table queries over a folder of made-up tables."""
    spark.createDataFrame(list(enumerate(made_texts())), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, "river stone")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made_vectors(60))], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = queries.benchmark_matches(spark, str(tmp_path))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")] and found.count() == 10
    found = queries.similar_vectors(spark, str(tmp_path))
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")] and found.count() == 60
    found = queries.aligned_tokens(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["bigint"] * 7 + ["string"] and found.count() == len(made_texts())
