"""Quoted messages linked to their originals in small conversations made up for the test."""

from tabfit.llm.quote_links import linked


def test_links_and_order(spark):
    rows = [
        (1, 0, "How do I sort a list?\nThanks"), (1, 1, "> how do i  sort a LIST?\nUse sorted()."), (1, 2, ">> How do I sort a list?\n> Use sorted().\nAnd reversed?"),
        (1, 3, "> Thanks\nWelcome"), (1, 4, "> never said\nWhat?"), (1, 5, "> And reversed?\n>Thanks\nPass reverse=True."), (2, 0, "> Thanks\nNo original here"), (2, 1, None), (2, 2, ""), (2, 3, ">\n> \nEmpty quotes"),
        (3, 0, "ok"), (3, 1, "ok"), (3, 2, "> ok\nSo?"), (3, 2, "> ok\nSo?"), (3, None, "> ok"), (None, 0, "alone"), (None, 1, "> alone\nReply"), (4, 0, "x\n" * 50_000), (4, 1, "> x\n" * 50_000),
    ]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn long, text string, depth string").repartition(3)
    got = {(r.conv_id, r.turn): (r.text if r.conv_id != 4 else "", r.quoted_lines, r.linked_lines, r.reply_to, r.thread, r.depth) for r in linked(frame).collect()}
    assert linked(frame).count() == len(rows) and linked(frame.limit(0)).count() == 0
    assert got == {
        (1, 0): (rows[0][2], 0, 0, None, 0, 0), (1, 1): ("Use sorted().", 1, 1, 0, 0, 1), (1, 2): ("And reversed?", 2, 2, 1, 0, 2), (1, 3): ("Welcome", 1, 1, 0, 0, 1),
        (1, 4): ("What?", 1, 0, None, 4, 0), (1, 5): ("Pass reverse=True.", 2, 2, 2, 0, 3), (2, 0): ("No original here", 1, 0, None, 0, 0), (2, 1): (None, 0, 0, None, 1, 0),
        (2, 2): ("", 0, 0, None, 2, 0), (2, 3): ("Empty quotes", 2, 0, None, 3, 0), (3, 0): ("ok", 0, 0, None, 0, 0), (3, 1): ("ok", 0, 0, None, 1, 0), (3, 2): ("So?", 1, 1, 1, 1, 1),
        (3, None): ("", 1, 0, None, None, 0), (None, 0): ("alone", 0, 0, None, 0, 0), (None, 1): ("Reply", 1, 1, 0, 0, 1), (4, 0): ("", 0, 0, None, 0, 0), (4, 1): ("", 50_000, 50_000, 0, 0, 1),
    }
