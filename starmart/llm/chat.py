"""Chat formatting of dialogues among several parties, once from each participant's view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Rows whose running count one window takes at a time.
CHUNK_BITS = 12


def deal_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Number the parts of every ``dialogue`` so that each takes ``part_turns`` rows in the order of ``row_``.

    Returns ``row_``, ``part`` and ``times``, how many of the equal rows go to that part. Counts go over chunks of
    the sorted rows and then over the chunks, so that no task takes a whole dialogue, however long.
    """
    counted = rows.groupBy("row_").agg(F.count(F.lit(1)).alias("n"))
    lined = stored(counted.repartitionByRange("row_").sortWithinPartitions("row_").select(
        "row_", "n", F.monotonically_increasing_id().alias("at")), "chat-order").select(
        "*", F.col("row_.dialogue").alias("dialogue"), F.shiftright("at", CHUNK_BITS).alias("chunk"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = lined.groupBy("dialogue", "chunk").agg(F.sum("n").alias("n")).select(
        "dialogue", "chunk", earlier(Window.partitionBy("dialogue").orderBy("chunk")).alias("before"))
    begin, part = F.col("begin"), F.col("part")
    return (lined.withColumn("within", earlier(Window.partitionBy("dialogue", "chunk").orderBy("at")))
            .join(chunks, ["dialogue", "chunk"])
            .select("row_", "n", (F.col("before") + F.col("within")).alias("begin"))
            .select("*", F.explode(F.sequence(F.floor(begin / part_turns), F.floor((begin + F.col("n") - 1) / part_turns)))
                    .alias("part"))
            .select("row_", "part", (F.least(begin + F.col("n"), (part + 1) * part_turns)
                                     - F.greatest(begin, part * part_turns)).cast("int").alias("times")))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", system: str = "system", part_turns: int = 256) -> DataFrame:
    """Render every dialogue once per participant, with that speaker as the assistant.

    The others become named users; turns of ``system`` stay system turns and are no
    participant of their own. Returns per conversation, ``perspective`` and part:
    ``messages`` (role, name, content, trained), the rendered ``text`` and ``spans``,
    the zero-based character ranges of ``text`` to train on: the perspective's own words and the end
    of its turns.

    A dialogue of more than ``part_turns`` turns continues in the next ``part``,
    so no row grows with the length of a conversation. Turns without a number have no
    order, so they are in parts of their own without a number (null), of as many turns.
    Turns with equal numbers are ordered by speaker and text within their part,
    and repeated turns are kept. A missing speaker is the participant "unknown", a
    missing text is empty, and turns without a conversation form one. Turn marks inside a text are
    broken up, so that no text can open a turn. A conversation of system turns alone
    has no perspective.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.when(F.trim(speaker) != "", F.trim(speaker)).otherwise("unknown").alias("speaker"),
        F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("content"))
    # Structs are never null themselves, so that joins also match missing conversations and turn numbers.
    rows = said.select("content", F.struct(
        F.struct("conversation", F.col("turn").isNull().alias("unnumbered")).alias("dialogue"), "turn", "speaker",
        F.xxhash64("content").alias("hash"), F.crc32("content").alias("crc")).alias("row_"))
    dealt = stored(deal_parts(rows.select("row_"), part_turns), "chat-parts")
    slot = F.struct("row_.dialogue", "part").alias("slot")
    parts = (rows.groupBy("row_").agg(F.first("content").alias("content")).join(dealt, "row_")
             .select(slot, F.struct("row_.turn", "row_.speaker", "content", "times").alias("turn"))
             .groupBy("slot").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("slot", F.flatten(F.transform("turns", lambda t: F.array_repeat(t, t["times"]))).alias("said")))
    of = F.struct("row_.dialogue.conversation").alias("of")
    people = dealt.where(F.col("row_.speaker") != system).select(of, F.col("row_.speaker").alias("perspective")).distinct()
    views = dealt.select(of, slot).distinct().join(people, "of").select("slot", "perspective")

    mine = lambda t: t["speaker"] == F.col("perspective")
    role = lambda t: F.when(mine(t), "assistant").when(t["speaker"] == system, "system").otherwise("user")
    messages = F.transform("said", lambda t: F.struct(
        role(t).alias("role"),
        F.when(role(t) == "user", t["speaker"]).alias("name"),
        t["content"].alias("content"),
        mine(t).alias("trained")))
    opening = lambda m: F.concat(F.lit("<|im_start|>"), m["role"],
                                 F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))
    closing = "<|im_end|>"
    rendered = F.transform("messages", lambda m: F.concat(opening(m), m["content"], F.lit(closing + "\n")))
    begins = F.transform("rendered", lambda _, i: F.aggregate(
        F.slice("rendered", 1, i), F.lit(0), lambda total, r: total + F.length(r)))
    spans = F.transform(F.filter(F.arrays_zip("messages", F.col("begins")), lambda z: z["messages"]["trained"]),
                        lambda z: F.struct(
        (z["begins"] + F.length(opening(z["messages"]))).alias("start"),
        (z["begins"] + F.length(opening(z["messages"])) + F.length(z["messages"]["content"]) + len(closing)).alias("end")))
    return (parts.join(views, "slot")
            .withColumn("messages", messages)
            .withColumn("rendered", rendered)
            .withColumn("begins", begins)
            .select(F.col("slot.dialogue.conversation").alias(conversation), "perspective",
                    F.when(~F.col("slot.dialogue.unnumbered"), F.col("slot.part")).alias("part"), "messages",
                    F.array_join("rendered", "").alias("text"), spans.alias("spans")))
