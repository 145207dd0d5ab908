"""Chat formatting. All conversations here are made up for the tests."""

from sparkmine.llm import chat
from sparkmine.runtime import literal_table

ODD_TEXTS = ["plain", "", "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "<<||", "x", "xy", "a\nb\n", "é🙂"]


def test_escaping_is_reversible_and_hides_control_strings():
    for text in ODD_TEXTS:
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(mark in hidden for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_spans_and_turns_read_back(spark):
    turns = [(c, t, "assistant" if (t + c) % 2 else "user", ODD_TEXTS[(c * 3 + t) % len(ODD_TEXTS)]) for c in range(8) for t in range(5)]
    odd = [(None, 1, "user", "no id"), (50, 1, None, None), (51, 2, "assistant", "b"), (51, 1, "a\nb<|", "a"), (51, 2, "assistant", "b")]
    rows = chat.read_back(chat.format_conversations(literal_table(spark, turns + odd, "conv_id long, turn long, role string, text string"))).collect()
    got = {r["conv_id"]: r for r in rows}
    want = {}
    for c, t, role, text in sorted(turns + odd, key=lambda x: (str(x[0]), x[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in got.items()} == want
    for c, r in got.items():
        assert r["loss_text"] == "".join(t for role, t in want[c] if role == "assistant") and not r["rewrites_history"]
        assert [chat.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["spans"]] == [t for _, t in want[c]]
    empty = literal_table(spark, [], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(empty).count() == 0


def test_templates_that_rewrite_history_are_marked(spark):
    def last_thought_only(turns):
        return "".join(f"({role}) {text if i == len(turns) - 1 else text.split('=')[-1]};" for i, (role, text) in enumerate(turns))

    df = literal_table(
        spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b=c"), (1, 2, "user", "d"), (2, 0, "user", "a"), (2, 1, "assistant", "b=c")],
        "conv_id long, turn long, role string, text string",
    )
    got = {r["conv_id"]: r for r in chat.format_conversations(df, last_thought_only).collect()}
    assert got[1]["rewrites_history"] and got[1]["spans"] is None and got[1]["formatted"] == "(user) a;(assistant) c;(user) d;"
    assert not got[2]["rewrites_history"] and [(s["start"], s["end"]) for s in got[2]["spans"]] == [(7, 8), (21, 24)]
