"""Tokenizer alignment, prefix trees and the toxicity classifier on small tables, against plain versions.

All texts, chat turns and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadpulse.llm import prefix_tree as trees
from roadpulse.llm.alignment import align_tokenizers
from roadpulse.llm.prefix_tree import gathered, prefix_tree
from roadpulse.llm.radix_tree import Node, insert
from roadpulse.llm.toxicity import score_toxicity, train_toxicity
from roadpulse.llm.vocabularies import byte_of_character

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The cat sat on the mat.", "the cat, the CAT", "Grüße aus Köln – 你好 👋🏽", "a\n\n  b\t c", "<|endoftext|> <s> <0x0A>", "x" * 3000,
         "odd ▁ piece", " leading", "trailing ", "word " * 2000, "", None, " ", "The cat sat on the mat.", "a" + " " * 200_000 + "b"]


def token_ends(ids, spelled) -> dict[int, int]:
    ends, at = {}, 0
    for i, token in zip(ids, spelled):
        at += len(token)
        ends[at] = i
    return ends


def test_alignment_equals_brute_force(spark):
    byte, piece = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    byte.encode_special_tokens = True
    name, code = {i: x for x, i in byte.get_vocab().items()}, byte_of_character()
    links, want = {}, {}
    for i, text in enumerate(TEXTS):
        whole = " " + (text or "")
        a, b = byte.encode(whole, add_special_tokens=False).ids, piece.encode(text or "")
        spelled_a = [bytes(code[x] for x in name[x]) for x in a]
        spelled_b = [bytes([int(piece.id_to_piece(x)[3:5], 16)]) if piece.is_byte(x) else piece.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(spelled_a) != whole.encode() or b"".join(spelled_b) != whole.encode():
            links[i], want[i] = [], (0, 0, "")
            continue
        ends_a, ends_b = token_ends(a, spelled_a), token_ends(b, spelled_b)
        groups, left = [], [sorted(x.items(), reverse=True) for x in (ends_a, ends_b)]
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = []
            for tokens in left:
                sides.append([])
                while tokens and tokens[-1][0] <= end:
                    sides[-1].append(str(tokens.pop()[1]))
            groups.append("|".join(map(",".join, sides)))
        links[i] = [(ends_a[end], ends_b[end]) for end in sorted(set(ends_a) & set(ends_b))]
        want[i] = (len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(x for found in links.values() for x in found)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    rows = align_tokenizers(docs, ["doc_id", "n_a"], BYTE_FILE, PIECE_FILE).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = links[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["groups_sha256"]) == want[row["doc_id"]]
        assert row["n_groups"] == row["n_links"] == len(found)
        assert row["count_sum"] == sum(counts[x] for x in found)
        assert row["n_best"] == sum(counts[x] == highest[x[1]] for x in found)
    assert want[TEXTS.index("odd ▁ piece")] == (0, 0, "")
    assert align_tokenizers(docs.limit(0), ["doc_id"], BYTE_FILE, PIECE_FILE).count() == 0


def test_radix_tree_keeps_all_keys_in_order():
    random_keys = random.Random(3)
    keys = {bytes(random_keys.choices(range(256), k=random_keys.randint(0, 3))) for _ in range(3000)} | {bytes([7]) * 50, bytes([7]) * 90} | {bytes([9, i]) for i in range(0, 200, 6)}
    root = Node(b"")
    for i, key in enumerate(sorted(keys, key=lambda x: x[::-1])):
        insert(root, key, i)
    found, stack, layouts = [], [(root, b"")], set()
    while stack:
        node, above = stack.pop()
        layouts.add(node.children.layout)
        assert node.value is not None or node is root or len(node.children.ordered()) > 1
        if node.value is not None:
            found.append(above + node.path)
        stack += [(child, above + node.path) for child in reversed(node.children.ordered())]
    assert found == sorted(keys)
    assert layouts == {"sorted", "indexed", "full"}


def brute_prefixes(conversations: dict[int, tuple]) -> list[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        sums[node] = (sum(sums[x][0] for x in below[node]) or 1, (len(members[node]) - 1) * words + sum(sums[x][1] for x in below[node]))
    return sorted((len(node), members[node][0], members[node[:-1]][0] if node else None, len(members[node]), len(below[node]), *sums[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node in members)


def test_prefix_tree_equals_brute_force(spark, monkeypatch):
    pick = random.Random(1)
    told = {i: tuple((pick.choice(["user", ""]), pick.choice(["a", "b c", "", "d  e\nf"])) for _ in range(pick.randint(0, 5))) for i in range(-20, 300)}
    told |= {i: (("user", "same start"), ("bot", "x y z")) for i in range(1000, 20_000, 400)}
    told[5000] = tuple(("user", str(i)) for i in range(3000))
    rows = [(i, [{"role": role, "text": text} for role, text in turns] or None) for i, turns in told.items()] + [(None, [{"role": "", "text": ""}])]
    conversations = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    names = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    for range_turns in (50, 10**9):
        monkeypatch.setattr(trees, "RANGE_TURNS", range_turns)
        found = [tuple(row) for row in prefix_tree(conversations).select(*names).collect()]
        assert sorted(found, key=lambda x: x[:2] + x[7:]) == sorted(brute_prefixes(told), key=lambda x: x[:2] + x[7:])
    assert prefix_tree(conversations.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "bot", "d"), (1, 2, "bot", "d"), (None, 1, "user", "lost")]
    turns = gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(row["conv_id"], [tuple(x) for x in row["turns"]]) for row in turns] == [(1, [("", "a"), ("user", ""), ("bot", "d"), ("bot", "d"), ("user", "c")])]


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up prose; toxic texts hold two forms of two invented insults."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abdeghilmnoprstu", k=pick.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(900):
        text = pick.choices(words, k=pick.randint(5, 150))
        if i % 5 == 0:
            for _ in range(2):
                text.insert(pick.randrange(len(text)), pick.choice(["zwackok", "quuxfi"]) + "".join(pick.choices("aeiou", k=2)))
        rows.append((i, " ".join(text), int(i % 5 == 0), 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double").cache()


def test_toxicity_of_unseen_forms(spark, judged):
    model = train_toxicity(judged, judged.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    rows = score_toxicity(judged, model, ["doc_id", "toxic", "score"]).where("doc_id % 3 = 1").collect()
    assert sum(row["score"] >= 0.7 for row in rows if row["toxic"]) >= 0.9 * sum(row["toxic"] for row in rows)
    assert not [row for row in rows if not row["toxic"] and row["score"] >= 0.7]
    # The worst words decide, however long the text is.
    odd = spark.createDataFrame([(1, "nothing here " * 50_000 + "zwackokuu"), (2, "nothing here " * 50_000), (3, None), (4, ""), (5, " \n"), (6, "x")], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in score_toxicity(odd, model, ["doc_id"]).collect()}
    assert scores[1] >= 0.7 > max(scores[i] for i in range(2, 7)) and scores[3] == scores[4] == scores[5]
    assert score_toxicity(odd.limit(0), model, ["doc_id"]).count() == 0


def test_toxicity_without_labels(spark, judged):
    labels = judged.select("doc_id", "toxic")
    for few, score in ((labels.limit(0), 0.5), (labels.selectExpr("doc_id", "cast(null as int) toxic"), 0.5)):
        assert {row["score"] for row in score_toxicity(judged, train_toxicity(judged, few), ["doc_id"]).collect()} == {score}
