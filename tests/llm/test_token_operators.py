"""Token alignment, token files and conversation repair against brute force on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import alignment, conversations, packing, wavelet

DOCS = "doc_id long, text string, links string, part int"


@pytest.fixture(scope="module")
def byte_tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, marks of both vocabularies, odd characters and copies."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(80)]
    return [None, "", " ", "  two  spaces ", "a <|endoftext|> b <s> </s> <unk> <0x41>", "mark ▁ here", "naïve 東京 🙂🙃 é", "\x00 \x07 tab\there\r\n",
            "same text", "same text", "x" * 3000, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], DOCS).repartition(3).persist()


def intervals(sizes):
    ends = np.cumsum(list(sizes)).tolist()
    return list(zip([0, *ends], ends))


def test_alignment_equals_brute_force(docs, texts, byte_tokenizer):
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    byte_tokenizer.encode_special_tokens = True
    hidden = {c: i for i, c in enumerate(c for c in range(256) if not (33 <= c < 127 or 161 <= c < 173 or c > 173))}
    of_char = {chr(256 + i): c for c, i in hidden.items()} | {chr(c): c for c in range(256) if c not in hidden}
    want, counts = {}, Counter()
    for doc, text in enumerate(texts):
        a = byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        a_bytes = [bytes(of_char[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            want[doc] = (0, 0, "", [])
            continue
        a_at, b_at = intervals(map(len, a_bytes)), intervals(map(len, b_bytes))
        links = [(i, j) for i, (_, e) in zip(a.ids, a_at) for j, (_, f) in zip(b, b_at) if e == f]
        groups, low = [], 0
        for cut in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= cut) for ids, at in ((a.ids, a_at), (b, b_at))))
            low = cut
        want[doc] = (len(a.ids), len(b), ";".join(groups), links)
        counts.update(links)
    byte_tokenizer.encode_special_tokens = False
    aligned = alignment.align_tokens(docs).persist()
    assert aligned.columns == ["doc_id", "part", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    got = {r["doc_id"]: r for r in aligned.collect()}
    scores = {r["doc_id"]: r for r in alignment.score_links(aligned, "doc_id").collect()}
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert want[5][0] == 0 and want[6][0] > 0 and any("," in groups for _, _, groups, _ in want.values())
    for doc, (n_a, n_b, groups, links) in want.items():
        row = got[doc]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == Counter(links)
        if links:
            assert scores[doc]["count_sum"] == sum(counts[x] for x in links)
            assert scores[doc]["n_best"] == sum(counts[x] == most[x[1]] for x in links)
        else:
            assert doc not in scores
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_coalescing_lists_all_overlaps():
    rng = random.Random(1)
    for _ in range(50):
        n = rng.randint(1, 40)
        cut = lambda: np.diff(sorted({0, n, *rng.sample(range(n + 1), rng.randint(0, n))}))
        a, b = cut(), cut()
        *_, left, right = alignment.coalesced(a, b)
        want = {(i, j) for i, (s, e) in enumerate(intervals(a)) for j, (t, f) in enumerate(intervals(b)) if s < f and t < e}
        assert sorted(zip(left.tolist(), right.tolist())) == sorted(want)


def test_token_files_give_every_document_back(spark, docs, texts, byte_tokenizer):
    path = wavelet.write_token_files(docs, "doc_id", shard_tokens=500)
    assert spark.read.parquet(path).count() > 3
    got = {r["doc_id"]: r for r in wavelet.read_token_files(spark, path).collect()}
    start, everything = 0, []
    for doc, text in enumerate(texts):
        ids = [*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = got[doc]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["tokens"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
        everything.append(ids)
    for token in (2, everything[3][0], 50256, 60_000):
        places = sorted((doc, at) for doc, ids in enumerate(everything) for at, i in enumerate(ids) if i == token)
        assert wavelet.count_token(spark, path, token) == len(places)
        assert sorted(map(tuple, wavelet.find_token(spark, path, token).collect())) == places
    empty = wavelet.write_token_files(docs.limit(0), "doc_id")
    assert wavelet.read_token_files(spark, empty).count() == wavelet.count_token(spark, empty, 2) == 0


@pytest.mark.parametrize("high", [1, 2, 300, 70_000])
def test_wavelet_matrix_answers_like_the_sequence(high):
    ids = np.random.default_rng(high).integers(0, high, 10_000)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert matrix.ids().tolist() == ids.tolist()
    for at in (0, 1, 4095, 4096, 9999):
        assert matrix.access(at) == ids[at]
        assert matrix.rank(int(ids[at]), at) == (ids[:at] == ids[at]).sum()
        assert matrix.select(int(ids[at])).tolist() == np.flatnonzero(ids == ids[at]).tolist()
    assert matrix.rank(high + 5) == matrix.rank(1 << 40) == len(matrix.select(1 << 40)) == 0


def test_two_million_spaces_are_packed(spark, byte_tokenizer):
    text = "a" + " " * 2_000_000 + "b"
    rows = packing.pack_documents(spark.createDataFrame([(text,)], "text string")).orderBy("start").collect()
    assert b"".join(r["tokens"] for r in rows) == np.array([*byte_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()


def all_repairs(rows, most):
    """(cost, edits, role initials, lines) of everything that can be done with (role, text, fault) rows for at most ``most``."""
    stack = [(0, "", "", (), 0)]
    while stack:
        cost, edits, roles, lines, at = stack.pop()
        if cost > most:
            continue
        if at == len(rows):
            yield cost, edits, roles, lines
        for role in ("user", "assistant"):
            stack.append((cost + 3, edits + "I", roles + role[0], (*lines, role + ":"), at))
        if at < len(rows):
            role, text, fault = rows[at]
            stack.append((cost + 4, edits + "D", roles, lines, at + 1))
            if fault not in ("blank", "duplicate"):
                short = 3 * (fault == "truncated")
                stack.append((cost + short, edits + "K", roles + (role[:1] or "-"), (*lines, f"{role}:{text}"), at + 1))
                for new in ("user", "assistant"):
                    stack.append((cost + short + 3, edits + "R", roles + new[0], (*lines, f"{new}:{text}"), at + 1))


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest(spark):
    # Invented chat turns.
    rng = random.Random(8)
    said = ["Hello.", "Why?", "Because!", "and then", " ", None, "Fine. \n"]
    chats = {c: [(rng.choice([None, 1, 2, 3, 5, 9]), rng.choice(["system", "user", "assistant", "assistant", "user", "tool", None]), rng.choice(said))
                 for _ in range(rng.randint(1, 4))] for c in range(60)}
    rows = [(c, *row) for c, chat in chats.items() for row in chat]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("piece", F.lit("clash"))
    got = {r["conversation"]: r for r in conversations.summarised(conversations.repair_conversations(df.repartition(5))).collect()}
    assert len(got) == len(chats)
    for c, chat in chats.items():
        chat = sorted(((t, r or "", x or "") for t, r, x in chat), key=lambda row: (row[0] is not None, row))
        judged = faults([row[1:] for row in chat])
        cost, edits, roles, lines = min(x for x in all_repairs(judged, 4 * len(chat)) if re.fullmatch("(s?(ua)+)?", x[2]))
        turns = {row[0] for row in chat if row[0] is not None}
        row = got[c]
        assert (row["cost"], row["edits"]) == (cost, edits)
        assert row["sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert row["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))


def test_long_conversation_is_repaired_in_pieces(spark):
    # Invented chat turns; one conversation holds nearly all rows.
    rng = random.Random(4)
    chat = [(i + i // 700, rng.choice(["user", "assistant"]), rng.choice(["Yes.", f"Number {i}.", f"number {i}", ""])) for i in range(3500)]
    rows = [(7, *row) for row in chat] + [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi."), (9, 0, "user", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    pieces = conversations.repair_conversations(df).persist()
    assert pieces.filter("conversation = 7").count() > 3
    got = {r["conversation"]: r for r in conversations.summarised(pieces).collect()}
    judged = faults([row[1:] for row in chat])
    best = {"": (0, "", ())}  # by the last role initial
    for role, text, fault in judged:
        best = _inserted(best)
        after = {}
        for last, (cost, edits, lines) in best.items():
            options = [(last, 4, "D", None)]
            if fault not in ("blank", "duplicate"):
                new = "assistant" if last == "u" else "user"
                options.append((new[0], 3 + 3 * (fault == "truncated"), "R", f"{new}:{text}"))
                if role == new:
                    options.append((new[0], 3 * (fault == "truncated"), "K", f"{role}:{text}"))
            for to, more, edit, line in options:
                value = (cost + more, edits + edit, (lines, line) if line else lines)
                after[to] = min(after.get(to, value), value, key=lambda x: x[:2])
        best = after
    best = _inserted(best)
    cost, edits, lines = min((best[k] for k in ("", "a") if k in best), key=lambda x: x[:2])
    text = []
    while lines:
        lines, line = lines
        text.append(line)
    row = got[7]
    assert (row["cost"], row["edits"]) == (cost, edits) and row["gaps"] == 4
    assert row["sha256"] == hashlib.sha256("\n".join(reversed(text)).encode()).hexdigest()
    assert row["duplicate"] == sum(f == "duplicate" for *_, f in judged)
    assert row["illegal"] == sum(a[1] == b[1] for a, b in zip(chat, chat[1:]))
    assert (got[1]["edits"], got[9]["edits"]) == ("KK", "KI")


def _inserted(best):
    """``best`` with a new turn after each state, where that is lighter."""
    best = dict(best)
    for _ in range(2):
        for last, (cost, edits, lines) in list(best.items()):
            new = "assistant" if last == "u" else "user"
            value = (cost + 3, edits + "I", (lines, new + ":"))
            best[new[0]] = min(best.get(new[0], value), value, key=lambda x: x[:2])
    return best


def test_no_turns_give_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.summarised(conversations.repair_conversations(df)).count() == 0
