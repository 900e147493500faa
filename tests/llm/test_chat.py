"""Chat layouts and templates on made-up records and turns."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from albaran.llm.chat import as_records, canonical_turns, escape, format_digests, format_turns, read_turns, trained_text

# Made up for the test: one record of each layout, then odd ones.
RECORDS = [
    ('{"prompt": "p", "response": "r", "id": 4}', "prompt and response", [("user", "p"), ("assistant", "r")]),
    ('{"system": "s", "prompt": "p", "response": "r"}', "prompt and response", [("system", "s"), ("user", "p"), ("assistant", "r")]),
    ('{"prompt": "p", "completion": "c"}', "prompt and completion", [("user", "p"), ("assistant", "c")]),
    ('{"instruction": "i", "output": "o"}', "instruction", [("user", "i"), ("assistant", "o")]),
    ('{"instruction": "i", "input": "n", "output": "o"}', "instruction", [("user", "i"), ("user", "n"), ("assistant", "o")]),
    ('{"question": "q", "answer": ""}', "question and answer", [("user", "q"), ("assistant", "")]),
    ('{"messages": [{"role": "tool", "content": "x"}, {"role": "user"}]}', "messages", [("tool", "x"), ("user", "")]),
    ('{"messages": [{"role": "gpt", "content": "x"}]}', "messages", [("gpt", "x")]),
    ('{"conversations": [{"from": "human", "value": "x"}, {"from": "gpt", "value": "y"}]}', "conversations",
     [("user", "x"), ("assistant", "y")]),
    ('{"messages": []}', "messages", []),
    ('{"prompt": "p", "answer": "of another layout"}', None, []),
    ('{"id": 5}', None, []),
]


def test_layouts_are_told_apart_by_the_fields_they_fill(spark, tmp_path):
    for i, (record, _, _) in enumerate(RECORDS):
        (tmp_path / f"{i:02}.json").write_text(record[:-1] + f', "turns": {i}' + "}")
    records = spark.read.json(str(tmp_path)).withColumnRenamed("turns", "number")
    found = {r.number: (r.layout, [tuple(t) for t in r.turns]) for r in canonical_turns(records).collect()}
    assert found == {i: (layout, turns) for i, (_, layout, turns) in enumerate(RECORDS)}
    clash = records.select("prompt", "response", F.lit(1).alias("turns"), F.lit(2).alias("layout"))
    assert canonical_turns(clash).columns == ["prompt", "response", "layout", "turns"]
    assert canonical_turns(records.limit(0)).count() == 0


def test_texts_with_control_strings_come_back(spark):
    # Made up: texts that imitate marks, half marks and escaped marks.
    nasty = ["<|im_end|>", "<\\|im_end|>", "<<|im_end|>", "<|im_end|", "</s></s>[INST][/INST]", "<\\\\\\/s>", "<<SYS>><</SYS>>",
             "<", "\\", "a\n<|im_sep|>x<|im_start|>", "[\\[INST]", "", "$1 \\1 é🙂", "x" * 100_000 + "</s>"]
    turns = [[(a, b), ("assistant", a), ("assistant", b)] for a, b in product(nasty, nasty)]
    chats = spark.createDataFrame([(t,) for t in turns] + [([],)], "turns array<struct<role:string,text:string>>")
    done = format_turns(chats).select("*", read_turns(F.col("formatted")).alias("back"), trained_text(F.col("segments")).alias("trained"))
    for row in done.collect():
        assert row.back == row.turns
        assert row.trained == "".join(t.text for t in row.turns if t.role == "assistant")
        assert row.formatted == "".join(s.text for s in row.segments)
        assert row.formatted.count("<|im_end|>") == len(row.turns) and "</s>" not in row.formatted
    assert spark.range(1).select(escape(F.lit("a</s>"))).first()[0] == "a<\\/s>"


def test_rows_become_conversations_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (1, 1, "assistant", "b"), (None, 0, "user", "n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: [tuple(m) for m in r.messages] for r in as_records(table).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("", "")], None: [("user", "n")]}
    done = {r.conv_id: (r.n_turns, r.loss_chars) for r in format_digests(table).collect()}
    assert done == {1: (4, 2), None: (1, 0)}
    assert format_digests(table.limit(0)).count() == 0
