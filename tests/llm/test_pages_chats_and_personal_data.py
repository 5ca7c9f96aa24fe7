import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.llm import main_text, personal_data
from tripflow.llm.quotations import conversations, quote_levels

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The patterns as they stand, with their conditions."""
    def fits(kind, part):
        digits = [int(c) for c in part if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return (True, kind != 1 or all(int(x) <= 255 for x in part.split(".")), 16 <= len(digits) <= 19 and luhn, 8 <= len(digits) <= 15)[kind]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(k, m[0])]


@settings(deadline=None, max_examples=1500)
@given(st.text(st.sampled_from("a0014@@..-+ ()"), max_size=50))
def test_pattern_spans_equal_the_plain_patterns(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_personal_data_is_found_and_masked(spark, odd_docs, no_docs):
    # made-up data: an address, and a card number whose check digit is wrong
    text = "write to jo.doe7@mail.example.com or pay with 4111111111111112 today"
    docs = spark.createDataFrame([(1, text), (2, "nothing here in 2024")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert got[1].spans == "email:9:33,card:46:62" and got[1].n_card == 0 and got[2].spans == ""
    assert {r.text for r in personal_data.redact(docs).collect()} == {"write to [email] or pay with [card] today", "nothing here in 2024"}
    assert personal_data.personal_data(odd_docs).count() == personal_data.redact(odd_docs).count() == odd_docs.count()
    assert personal_data.personal_data(no_docs).count() == 0


def test_overlapping_personal_data_is_masked_whole(spark):
    # made-up addresses; the first is an email and holds an ip
    docs = spark.createDataFrame([(1, "mail root@10.0.0.1 or ask 10.0.0.2 now")], "doc_id long, text string")
    assert personal_data.redact(docs).first().text == "mail [email] or ask [ip] now"


def test_main_text_of_an_unseen_layout(spark):
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><div class="menu"><a href="/">Home</a><a href="/b">News</a></div>
      <div class="article"><h1>A &amp; B</h1><p>First   part,<br>with a break and a <a href="/x">link</a> in it.<p>Second part of the text.</div>
      <div class="comments"><p>I do not agree.</p></div><footer>&copy; us</footer></body>"""
    rows = [(1, page, 5), (2, None, 6), (3, "", 7), (4, "<p", 8), (None, "<div>" * 3000, 9)]
    got = {r.page_id: r for r in main_text.main_text(spark.createDataFrame(rows, "page_id int, html string, n_chars int")).collect()}
    assert got[1].text == "A & B\n\nFirst part, with a break and a link in it.\n\nSecond part of the text."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == "" and len(got) == 5


def test_a_head_ends_without_its_end_tag():
    body = '<div class="article"><h1>High water</h1><p>First part of the text, with a few words more.<p>Second part of the text.</div>'
    model = main_text.train()
    whole = main_text.extract(f"<html><head><title>t</title></head><body>{body}</body></html>", model)
    assert whole.startswith("High water") and whole.endswith("Second part of the text.")
    for start in ("<html><head><title>t</title><meta charset=utf-8><body>", "<head><script>var a='<p>no</p>'</script><link href=x>", "<head><head><title>t</title></head><body>"):
        assert main_text.extract(start + body, model) == whole
    assert [parts for _, parts in main_text.parse("<head><title>t</title> <style>p {}</style>Plain text").blocks] == [["Plain text"]]


def test_stray_end_tags_cost_little():
    page = "<div>" * 8000 + "<p>text</p>" + "</section>" * 8000
    start = time.process_time()
    assert main_text.parse(page).elements
    assert time.process_time() - start < 2


def test_messages_are_linked_through_their_quotes(spark):
    # made-up messages; 7 quotes a message that is not there, 9 repeats the first one
    rows = [(1, "Shall we meet?"), (2, "Yes,\nat noon.\n> Shall  we\n> meet?"), (3, "Fine.\n> yes, at noon.\n>> Shall we meet?"), (4, "No.\n> Shall we meet?"),
            (7, "Lost.\n> who knows"), (9, "Shall we meet?"), (10, None), (10, None), (None, "x")]
    got = {r.message_id: tuple(r)[2:] + (r.conversation_id,) for r in conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (None, 0, "Shall we meet?", 1), 2: (1, 1, "Yes,\nat noon.", 1), 3: (2, 2, "Fine.", 1), 4: (1, 1, "No.", 1),
                   7: (None, 0, "Lost.", 7), 9: (None, 0, "Shall we meet?", 9), 10: (None, 0, "", 10)}
    assert quote_levels("> > a\n>> b\nc") == ["c", "", "a\nb"]


def test_threads_with_the_same_turns_stay_apart(spark):
    # made-up messages: two threads share their second and third turn
    def thread(first, turns):
        return [(first + k, "\n".join(f"{'>' * d} {turns[k - d]}" if d else turns[k] for d in range(k + 1))) for k in range(len(turns))]
    rows = thread(10, ["Where is the key?", "Thanks!", "You are welcome!", "Bye."]) + thread(20, ["When do we leave?", "Thanks!", "You are welcome!", "See you."])
    rows += [(30, "Short quote.\n> You are welcome!\n>> Thanks!"), (31, "Last turn lost.\n> You are welcome!\n>> Thanks!\n>>> When do we leave?\n>>>> Hello.")]
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {10: (10, None), 11: (10, 10), 12: (10, 11), 13: (10, 12), 20: (20, None), 21: (20, 20), 22: (20, 21), 23: (20, 22), 30: (10, 12), 31: (20, 22)}


def test_long_reply_chains(spark):
    rows = [(i, f"message {i}\n> message {i - 1}\n>> message {i - 2}") for i in range(1, 40)]
    got = conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert all(r.conversation_id == 1 and r.depth == r.message_id - 1 for r in got)


def test_replies_to_single_paragraphs_find_their_message(spark):
    # made-up mails
    mails = [(1, "Hello all,"), (2, "Hello all,\n\nthe pump is loud.\n\nWho has the key\nto the shed?\n\nBest, Kim"), (3, "Hello all,\n\nlunch is at noon."),
             (4, "> Who has the key to the shed?\n\nI have it."), (5, "> Hello all,\nHi!\n> lunch is at noon.\nFine."), (6, "> Nobody said this.\nReally?"),
             (7, "> I have it.\nThanks.")]
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert got == {1: (None, 1, 0), 2: (None, 2, 0), 3: (None, 3, 0), 4: (2, 2, 1), 5: (3, 3, 1), 6: (None, 6, 0), 7: (4, 2, 2)}
