"""Normalized records as chat transcripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import json_values as J

# A normalized gold call: the name and the arguments, each as JSON.
GOLD_CALL = r'(?s)^\{"name":("(?:[^"\\]|\\.)*+"),"arguments":(.*)\}$'


def chat_messages(query: Column, gold_call: Column) -> Column:
    """JSON array of two turns: the user's request, and the assistant's call with its arguments as JSON text.

    ``gold_call`` is spelled as normalization writes it; numbers and the order of keys stay.
    """
    function = J.build_object([("name", F.regexp_extract(gold_call, GOLD_CALL, 1)),
                               ("arguments", J.quote(F.regexp_extract(gold_call, GOLD_CALL, 2)))])
    user = J.build_object([("role", F.lit('"user"')), ("content", J.quote(query))])
    assistant = J.build_object([("role", F.lit('"assistant"')), ("content", F.lit("null")),
                                ("tool_calls", F.concat(F.lit('[{"function":'), function, F.lit("}]")))])
    return J.array_of(F.array(user, assistant))
