"""Fingerprints, spelling variants and conversation tries, against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from weir.llm import fingerprints, prefix_trie, spelling

WORDS = re.compile("[^\x20\x09-\x0d]+")


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "One two", "É x\x1cy é Z", "again " * 90]
    for _ in range(12):
        words = draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=60)
        for _ in range(6):
            texts.append(" ".join(words))
            words = words[: draw.randrange(60)] + ["changed"] + words[40:]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "y"), (None, "one", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    want = {t: plain_fingerprint(t) for t in texts}
    found = components(set(want.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    least = defaultdict(lambda: 1 << 60)
    for i, t, _ in rows:
        if i is not None:
            least[found[want[t]]] = min(i, least[found[want[t]]])
    got = Counter(tuple(r) for r in fingerprints.fingerprint_groups(docs).collect())
    assert got == Counter((i, f"{want[t]:016x}", least[found[want[t]]]) for i, t, _ in rows)
    assert fingerprints.fingerprint_groups(docs.where("false")).count() == 0


def test_neighbouring_segments_are_not_sent_whole_to_every_task(spark, tmp_path):
    spark.range(40).select(F.col("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    plan = fingerprints.near_fingerprints(spark.read.parquet(f"{tmp_path}/prints"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [segment" in plan


@pytest.mark.parametrize("crowd", [1, 1000])
def test_links_of_near_fingerprints(spark, monkeypatch, crowd):
    """Comparing pairs and linking through common neighbours give the same groups."""
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    draw, numbers = random.Random(9), {0, (1 << 64) - 1, 1 << 63, 3 << 62}
    for _ in range(40):
        n = draw.getrandbits(64)
        for _ in range(5):
            numbers.add(n)
            for _ in range(draw.randint(1, 3)):
                n ^= 1 << draw.randrange(64)
    signed = [(n - (1 << 64) * (n >> 63),) for n in numbers]
    links = fingerprints.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    pairs = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links}
    near = lambda a, b: (a ^ b).bit_count() <= 2
    assert all(near(*p) for p in pairs)
    assert components(numbers, lambda a, b: frozenset((a, b)) in pairs) == components(numbers, near)


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [8, 2048])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw, counts = random.Random(3), {"aaaaaa": 9, "aaaaa": 4, "é": 3, "ö": 8, "zz" * 200: 5, "zz" * 200 + "y": 50}
    for _ in range(40):
        word = "".join(draw.choices("abcé", k=draw.randint(4, 9)))
        for _ in range(5):
            counts[word] = draw.choice((3, 3, 6, 7, 12, 40, 100))
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(("", "a", "bé")) + word[i + 1 :] or "b"
    near = {w: sorted((x for x in counts if one_error(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= 2 * counts[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(words).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_words_of_texts(spark):
    texts = ["Élan ÉLAN élan's x2y ÿþ—Aa", None, "", "élan " * 5000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(r.word for r in spelling.letter_runs(docs).collect()) == want
    found = spelling.vocabulary(spelling.letter_runs(docs), least_letters=4, least_uses=1).collect()
    assert {(r.word, r.n) for r in found} == {(w, n) for w, n in want.items() if len(w) >= 4}


def plain_trie(conversations):
    """Every opening with its members, and from these all columns."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1]) if p else 0
    out = Counter()
    for p, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(p))
        parent = members[p[:-1]][0] if p else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out[own[0], len(p), parent, len(own), children[p], leaves[p], saved[p], sha] += 1
    return out


@pytest.mark.parametrize("power", [1, 3, 14])
def test_prefix_trie(spark, monkeypatch, power):
    """The size of blocks, and prefixes over several blocks, don't change the result."""
    monkeypatch.setattr(prefix_trie, "BLOCK_POWER", power)
    draw, conversations = random.Random(4), {}
    for c in draw.sample(range(1000), 120):
        n = draw.choice((1, 1, 2, 3, 3, 5, 40))
        conversations[c] = [(draw.choice(("user", "")), draw.choice(("", "hi", "hello é"))) for _ in range(n)]
    conversations[1 << 60] = conversations[min(conversations)]
    rows = [(c, i or None, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 0)]
    draw.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    paths = prefix_trie.conversation_paths(messages)
    empty = spark.createDataFrame([(1001, b"", []), (1002, b"", [])], "conv_id long, path binary, sizes array<int>")
    for table, known in ((paths, conversations), (paths.union(empty), conversations | {1001: [], 1002: []}), (empty, {1001: [], 1002: []})):
        assert Counter(tuple(r) for r in prefix_trie.prefix_trie(table).collect()) == plain_trie(known)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(messages.where("false"))).count() == 0


def test_equal_turns_are_ordered_by_role_and_text(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (1, None, "z", "zz"), (2, 1, "a", "y"), (2, 0, "z", "zz")]
    paths = {r.conv_id: r for r in prefix_trie.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [len(paths[1].path) // 16, paths[1].sizes] == [4, [2, 1, 1, 1]]
    assert prefix_trie.shared_turns(paths[1].path, paths[2].path) == 2
