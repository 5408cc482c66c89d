"""Web archives and conversations, on small rows made up for the tests."""

import io

import pytest

from weir.llm import quotations, warc


def test_archives_round_trip(spark):
    # Made up: equal, missing and empty pages, a page that looks like a record, repeated rows, missing ids.
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\né"
    pages = [(3, "http://a/x y", "same"), (1, "http://b\r\n", "same"), (2, None, None), (4, "u", ""), (5, "u", tricky), (None, "u", "same"), (6, "u", "once"), (6, "u", "once")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, type string")
    rows = warc.captures(warc.read_records(warc.write_archives(table))).collect()
    got = sorted((int(r.fields.get("page", -1)), r.type, r.fields.get("refers-to-page")) for r in rows)
    assert got == [
        (-1, "revisit", "1"), (1, "response", None), (2, "response", None), (3, "revisit", "1"),
        (4, "revisit", "2"), (5, "response", None), (6, "response", None), (6, "response", None),
    ]
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in rows:
        assert r.digest == warc.payload_digest(html[int(r.fields["page"]) if "page" in r.fields else None])
        assert r.type == "revisit" or r.payload == html[int(r.fields["page"])]
        assert r.request.headers["WARC-Concurrent-To"] == r.id
    assert warc.captures(warc.read_records(warc.write_archives(table.where("false")))).count() == 0


def test_a_cut_archive_is_noticed():
    with pytest.raises(ValueError, match="ends within"):
        list(warc.parse(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")))


def test_quotes_lead_to_the_latest_earlier_message(spark):
    # A made-up conversation.
    talk = [
        (1, 0, "How are you?\nFine weather."),
        (1, 1, "> how  are you?\nWell."),
        (1, 2, ">> How are you?\n> Well.\nGood to hear."),
        (1, 1500, "> Good to hear.\n> Not said by anyone.\nLate answer"),
        (1, 3, None),
        (2, 0, "> Well.\nAnother conversation"),
        (None, 1, "> Well."),
    ]
    rows = spark.createDataFrame([(c, t, "user", x) for c, t, x in talk], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, [(q.level, q.original) for q in r.quoted or []]) for r in quotations.reply_ordered(rows).collect()}
    assert found == {
        (1, 0): ("How are you?\nFine weather.", None, []),
        (1, 1): ("Well.", 0, [(1, 0)]),
        (1, 2): ("Good to hear.", 1, [(2, 0), (1, 1)]),
        (1, 1500): ("> Good to hear.\n> Not said by anyone.\nLate answer", 2, [(1, 2)]),
        (1, 3): ("", None, []),
        (2, 0): ("> Well.\nAnother conversation", None, []),
        (None, 1): ("> Well.", None, []),
    }


def test_quotes_with_other_line_breaks_lead_to_their_message(spark):
    # A made-up conversation.
    talk = [
        (0, "The meeting is moved to Friday at ten, since the large\nroom is taken on Thursday."),
        (1, "I can't come on Friday.\nFine\nweather."),
        (2, "> The meeting is moved to Friday\n> at ten, since the large room is\n> taken on Thursday.\nThanks"),
        (3, ">> The meeting is moved to Friday at ten,\n>> since the large room is taken on Thursday.\n> Thanks\nSure"),
        (4, "> Fine weather.\nIndeed"),
        (5, "> Nobody ever wrote this\n> in here.\nOh"),
    ]
    rows = spark.createDataFrame([(1, t, "user", x) for t, x in talk], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.text, r.reply_to, [(q.level, q.original) for q in r.quoted or []]) for r in quotations.reply_ordered(rows).collect()}
    assert [found[t] for t in range(2, 6)] == [
        ("Thanks", 0, [(1, 0)]),
        ("Sure", 2, [(2, 0), (1, 2)]),
        ("Indeed", 1, [(1, 1)]),
        ("> Nobody ever wrote this\n> in here.\nOh", None, []),
    ]


def test_only_repeated_text_is_taken_out(spark):
    # Made-up messages, one with program output and one with very many quoted lines.
    many = [f"line number {i}" for i in range(20_000)]
    talk = [
        (0, "Try this:\n>>> print(1)\n1"),
        (1, "\n".join(many)),
        (2, "\n".join(f"> {x}\nanswer {i}" for i, x in enumerate(many))),
        (3, ">\n> \n\n>> >"),
    ]
    rows = spark.createDataFrame([(7, t, "user", x) for t, x in talk], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.text, r.reply_to) for r in quotations.reply_ordered(rows).collect()}
    answers = "\n".join(f"answer {i}" for i in range(len(many)))
    assert found == {0: (talk[0][1], None), 1: (talk[1][1], None), 2: (answers, 1), 3: (talk[3][1], None)}
    assert quotations.reply_ordered(rows.where("false")).count() == 0


def test_any_url_is_archived(spark):
    # Made-up urls, most of them malformed.
    urls = ["http://[abc/x", "http://[::1", "//", ":", "", None, "http://a.b:port/é x?q#f", "http://\u2100.com/", "no url\r\nHost: x"]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = warc.captures(warc.read_records(warc.write_archives(pages))).collect()
    assert sorted(int(r.fields["page"]) for r in rows) == list(range(len(urls)))
