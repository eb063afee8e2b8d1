"""Keyword routing of the chat widget's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import local_wall_clock
from tiffin.functions.text import strip_space

# The widget's keywords in the order they are tried, with their canned
# replies, and the reply when none matches.
DEFAULT_RULES = [
    ("menu", "Today's dishes are listed on the menu page; tap one to add it to your cart."),
    ("price", "Every dish shows its price next to its name on the menu page."),
    ("hello", "Good day! What would you like to know?"),
]
FALLBACK = ("fallback", "I can help with our dishes and what they cost. Which would you like?")


def route_chat_messages(messages: DataFrame, rules=DEFAULT_RULES, fallback=FALLBACK,
                        dedupe: bool = True) -> DataFrame:
    """Each non-blank message with its intent and reply.

    The text is trimmed; the first keyword found anywhere in the
    lower-cased text wins.  Rows with the same (conv_id, turn) are copies
    of one message and are kept once.
    """
    text = strip_space(F.col("text"))
    lowered = F.lower(F.col("text"))
    intent, reply = F.lit(fallback[0]), F.lit(fallback[1])
    for keyword, answer in reversed(list(rules)):
        hit = lowered.contains(keyword)
        intent = F.when(hit, F.lit(keyword)).otherwise(intent)
        reply = F.when(hit, F.lit(answer)).otherwise(reply)
    kept = (messages.select("conv_id", "turn", "sent_at", text.alias("text"))
            .filter(F.col("text").isNotNull() & (F.col("text") != "")))
    if dedupe:
        kept = kept.dropDuplicates(["conv_id", "turn"])
    return kept.select("conv_id", "turn", "text", intent.alias("intent"), reply.alias("reply"),
                       "sent_at")


def chat_intent_mix(routed: DataFrame) -> DataFrame:
    """Messages and conversations per local day and intent."""
    day = F.to_date(local_wall_clock(F.col("sent_at")))
    return (routed.withColumn("day", day).groupBy("day", "intent")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("conv_id").alias("conversations")))
