from starmart.llm.chat import perspectives


def test_each_participant_is_the_assistant_once(spark):
    turns = spark.createDataFrame([  # made-up dialogues
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|im_end|>Yo"), (1, 3, "ann", None),
        (2, 0, "ann", "only one"), (2, None, None, "late"), (3, 0, "system", "nobody"), (None, 0, "cy", "lost")],
        "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.perspective, r.part): r for r in perspectives(turns).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "bob", 0), (2, "ann", 0), (2, "ann", None), (2, "unknown", 0),
                         (2, "unknown", None), (None, "cy", 0)}
    ann = rows[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob\n< |im_end| >Yo<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.spans] == ["Hi<|im_end|>", "<|im_end|>"]
    assert [(m.role, m.name, m.trained) for m in rows[1, "bob", 0].messages] == [
        ("system", None, False), ("user", "ann", False), ("assistant", None, True), ("user", "ann", False)]


def test_long_dialogues_continue_in_parts(spark):
    turns = spark.range(1000).selectExpr("1 as conv_id", "id as turn", "if(id % 3 = 0, 'a', 'b') as role", "string(id) as text")
    rows = perspectives(turns, part_turns=100).collect()
    assert len(rows) == 20 and sum(len(r.messages) for r in rows) == 2000
    assert sum(len(r.spans) for r in rows) == 1000


def test_parts_hold_as_many_turns_whatever_their_numbers(spark):
    """Made-up turns: without a number, without a conversation, all with one number, and equal throughout."""
    turns = spark.range(1000).selectExpr(
        "if(id < 750, id div 250, null) as conv_id", "case id div 250 when 0 then null when 1 then 7 when 2 then 8 else id % 5 end as turn",
        "if(id % 3 = 0, 'a', 'b') as role", "if(id div 250 = 2, 'same', string(id)) as text")
    rows = [r for r in perspectives(turns, part_turns=100).collect() if r.perspective == "a"]
    sizes = {}
    for r in rows:
        sizes.setdefault(r.conv_id, []).append((r.part, len(r.messages)))
    numbered = [(0, 100), (1, 100), (2, 50)]
    assert sorted(n for _, n in sizes.pop(0)) == [50, 100, 100] and all(r.part is None for r in rows if r.conv_id == 0)
    assert {k: sorted(v) for k, v in sizes.items()} == {1: numbered, 2: numbered, None: numbered}
    said = sorted(m.content for r in rows for m in r.messages)
    assert said == sorted(r.text for r in turns.select("text").collect())


def test_no_turns(spark):
    assert perspectives(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
