"""Archives, tokens, chat format and benchmark overlap against plain versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import tracemalloc

import pytest
import tiktoken

from placepulse.llm import byte_bpe, chat, chat_digests, decontaminate, warc

DOCS = "doc_id long, text string, ids string, end int"


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.codec_from(byte_bpe.read_vocabulary(), byte_bpe.SPLIT_PATTERN)


def test_encoder_matches_the_tokenizer_library(codec):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, byte_bpe.read_vocabulary().splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(3)
    parts = ["a", "th", "ing", "é", "ß", "漢", "\n", " ", "   ", "#", "12", "\U0001f600", "'s", "\x00"]
    texts = ["", "a" * 5000, " " * 300 + "x", "漢" * 500, "<|endoftext|>"]
    texts += ["".join(chance.choices(parts, k=chance.randint(1, 80))) for _ in range(800)]
    for text in texts:
        ids = codec.encode(text)
        assert list(byte_bpe._unpack(ids)) == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_tokens_of_odd_rows(spark):
    rows = [(1, None, "x", 0), (1, None, "x", 0), (None, "ok", None, None), (2, "", "y", 1)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, DOCS))
    found = byte_bpe.decode_ids(encoded).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, bytes(r.decoded)) for r in found) == [
        (0, 1, b"ok"), (1, 0, b""), (1, 0, b""), (2, 0, b""),
    ]
    assert byte_bpe.encode_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_encoded_pieces_are_freed_after_the_last_row():
    codec = byte_bpe.BytePairCodec({bytes([i]): i for i in range(256)})
    tracemalloc.start()
    try:
        rows = ((i, f"word {i}") for i in range(50_000))
        assert sum(n for _, n, _ in codec.encode_rows(rows)) == sum(len(f"word {i}") for i in range(50_000))
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < most / 10


def test_archives_return_what_was_stored(spark):
    long = "<p>" + "ü" * 200_000
    pages = [(5, "http://a/ b", "same"), (3, None, "same"), (9, "u", None), (4, "u", ""), (7, "u", long), (None, "u", "same")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert all(r.intact for r in found.values())
    kinds = {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()}
    assert kinds == {
        5: ("revisit", 3, 4), 3: ("response", None, 4), 9: ("revisit", 4, 0), 4: ("response", None, 0),
        7: ("response", None, 400_003), None: ("response", None, 4),
    }
    digest = base64.b32encode(hashlib.sha1(long.encode()).digest()).decode()
    assert found[7].payload_digest == digest and found[5].payload_digest == found[3].payload_digest
    assert found[5].url == "http://a/%20b"


def test_reader_notices_damage():
    good = warc.record_bytes(1, "u", b"payload", warc.payload_digest(b"payload"), 7, None, "2020-01-01T00:00:00Z")
    # Deliberately wrong digest, made up for the test.
    bad = warc.record_bytes(2, "u", b"payload", warc.payload_digest(b"other"), 7, None, "2020-01-01T00:00:00Z")
    assert [r.intact for r in warc.read_records(io.BytesIO(good + bad))] == [True, False]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-12])))


def test_conversations_read_back(spark):
    # Made-up turns with control strings and escapes inside.
    texts = ["</s>[INST] ok [/INST]", "\\<|end|>\\", None, "", "<", "<|text|>" * 3, "a\\|b", "\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts * 5)]
    rows += [(None, None, None, None), (2, 1, "assistant", "b"), (2, 1, "assistant", "a")]
    source = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_digests.conversation_digests(source).collect()}
    trained = "".join(t or "" for _, _, role, t in rows[:40] if role == "assistant")
    every = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows[:40])
    assert found[1].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert found[1].loss_chars == len(trained)
    assert found[1].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
    assert found[2].loss_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert (found[None].n_turns, found[None].loss_chars) == (1, 0)


def test_template_that_rewrites_history_is_noticed():
    def last_only(turns):
        return "".join(f"[{t['content'] if t is turns[-1] else '-'}]" for t in turns)

    turns = [{"role": "assistant", "content": c} for c in ("one", "two")]
    assert [located[5] for located in chat.locate_turns(last_only, turns)] == [False, True]
    whole = chat.marked_turns(turns)
    assert "".join(located[2] for located in chat.locate_turns(chat.marked_turns, turns)) == whole


def test_long_conversations_are_rendered_whole(spark):
    def last_messages(turns):
        return "".join(f"[{t['content']}]" for t in turns[-20:])

    def numbered(turns):
        return "".join(f"{i}:{t['content']};" for i, t in enumerate(turns))

    turns = [{"role": "assistant" if i % 2 else "user", "content": f"t{i}"} for i in range(40)]
    assert [located[5] for located in chat.locate_turns(last_messages, turns)] == [False] * 20 + [True] * 20
    assert "".join(located[2] for located in chat.locate_turns(numbered, turns)) == numbered(turns)
    assert list(chat.locate_turns(chat.marked_turns, turns, reach=0)) == list(chat.locate_turns(chat.marked_turns, turns))
    rows = spark.createDataFrame([(1, i, t["role"], t["content"], "x") for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string, piece string")
    found = chat.format_conversations(rows, numbered).orderBy("turn_index").collect()
    assert "".join(r.piece for r in found) == numbered(turns)
    trained = [r.piece[r.loss_start : r.loss_end] for r in found if r.loss_start is not None]
    assert trained == [t["content"] for t in turns if t["role"] == "assistant"]
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_benchmark_overlap_by_hand(spark):
    item = " ".join(f"w{i}" for i in range(14))
    bench = [("q1", item), ("q2", "Short One"), ("q2", "Short One"), ("q3", None), (None, "zzz"), ("q4", "...")]
    docs = [
        (1, "x, " + item.upper().replace(" ", " -- ") + "! y", "", 0), (2, "a short, ONE b", "", 0),
        (3, None, "", 0), (4, "zzz short", "", 0), (5, "short one " + "é " * 100, "", 0), (1, "", "", 0),
    ]
    found = decontaminate.find_benchmark_text(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, "item_id string, text string")
    ).collect()
    got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.items), r.contaminated) for r in found)
    assert got == [
        (1, 0, 0, (), False), (1, 16, 14, ("q1",), True), (2, 4, 2, ("q2",), True), (3, 0, 0, (), False),
        (4, 2, 0, (), False), (5, 102, 2, ("q2",), False),
    ]
    spans = next(r.spans for r in found if r.doc_id == 2)
    assert [docs[1][1][s.start : s.end] for s in spans] == ["short, ONE"]


def plain_overlap(words, items, size):
    """Flags of the words inside item windows and the ids found, by trying every place."""
    hit, found = [False] * len(words), set()
    for item, text in items:
        own = text.split()
        for start in range(max(1, len(own) - size + 1) if own else 0):
            window = own[start : start + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    found.add(item)
                    hit[at : at + len(window)] = [True] * len(window)
    return hit, found


def test_benchmark_overlap_matches_trying_every_place():
    chance = random.Random(2)
    for _ in range(3000):
        size, letters = chance.choice([1, 2, 3, 4, 6, 13]), chance.choice(["ab", "abcde"])
        items = [
            (f"q{chance.randint(0, 4)}", " ".join(chance.choices(letters, k=chance.randint(0, 3 * size))))
            for _ in range(chance.randint(0, 5))
        ]
        words = chance.choices(letters + "z", k=chance.randint(0, 40))
        if items:
            words[5:5] = chance.choice(items)[1].split()
        hit, found = decontaminate.Benchmark(items, size).scan([w.encode() for w in words])
        assert (hit.tolist(), found) == plain_overlap(words, items, size)


def test_large_benchmarks_take_several_passes(spark):
    chance = random.Random(5)
    items = [(f"q{i}", " ".join(f"w{chance.randint(0, 400)}" for _ in range(30))) for i in range(40)]
    texts = [" ".join(chance.choice(items)[1] for _ in range(3)) + " tail" * 20 for _ in range(30)]
    texts += [None, "", "x " * 200_000 + items[3][1]]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "key long, body string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    names = {"id_column": "key", "text_column": "body"}
    once = decontaminate.find_benchmark_text(docs, bench, **names)
    often = decontaminate.find_benchmark_text(docs, bench, **names, pass_bytes=1000)
    assert sorted(once.collect(), key=str) == sorted(often.collect(), key=str)
    assert decontaminate.find_benchmark_text(docs.limit(0), bench, **names).count() == 0
    assert not any(r.n_hit for r in decontaminate.find_benchmark_text(docs, bench.limit(0), **names).collect())


def test_archives_refuse_folders_they_cannot_write(spark):
    pages = spark.createDataFrame([(1, "u", "x")] * 2, "page_id long, url string, html string")
    with pytest.raises(ValueError, match="cannot be stored"):
        warc.write_archives(pages, "dbfs:/archives")
    # Repeated rows are stored in full; no rows make no archives.
    assert [r.record_type for r in warc.read_archives(warc.write_archives(pages)).collect()] == ["response"] * 2
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
