"""Chat conversations as training text with a loss mask.

The turns of a conversation are rendered by a compiled template. Texts and roles
are escaped, so a text that contains the template's own control strings can't be
mistaken for a turn, and everything can be read back exactly.

Defined cases: a NULL text or role is empty; turns are ordered by number, then
role and text; repeated rows are repeated turns; a conversation without an
assistant turn has an empty mask; other columns of the input are not returned.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.templates import compile_template

TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
CONTROLS = ("<turn>", "<text>", "</turn>")
TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
# A backslash, or the second character of a control string.
SPECIAL = re.compile(r"\\|" + "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})." for c in CONTROLS), re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every backslash and inside every control string."""
    return SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``spans`` (start, end) of what the model should learn."""
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *text.values()))).alias("turns"))

    def render(rows: pd.Series) -> pd.DataFrame:
        compiled = compile_template(template, {"escape": escape})
        outputs = [compiled({"turns": [dict(t) if isinstance(t, dict) else t.asDict() for t in turns]}) for turns in rows]
        return pd.DataFrame({"formatted": ["".join(o.chunks) for o in outputs], "spans": [[list(s) for s in o.spans] for o in outputs]})

    done = grouped.select("conv_id", F.pandas_udf(render, "formatted string, spans array<array<int>>")("turns").alias("done"))
    return done.select("conv_id", "done.*")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading the output back gives: turns, loss text and sizes."""

    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(formatted, spans):
            found = read_back(text)
            loss = "".join(unescape(text[a:b]) for a, b in marked)
            whole = "".join(f"{role}\n{said}\n" for role, said in found)
            rows.append((len(found), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    done = format_conversations(turns).select("conv_id", F.pandas_udf(digest, kind)("formatted", "spans").alias("d"))
    return done.select("conv_id", "d.*")
