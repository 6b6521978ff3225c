"""JSON values as their input spells them.

Spark's JSON functions respell numbers (2.50 as 2.5, 1e3 as 1000.0) and sort or
repeat keys.  These functions keep the spelling.  They run in Python, so callers
give them null for every row whose value is a plain string.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Number(str):
    """A JSON number's text."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)


def _quoted(text: str) -> str:
    whole = all(not "\ud800" <= c <= "\udfff" for c in text)
    return json.dumps(text, ensure_ascii=not whole)


def compact(value, number: Callable[[str], str] = str, ordered: bool = False) -> str:
    """JSON text without white space; keys in their order, or sorted.

    Works on a stack, so values may be nested as deep as the parser allows.
    Tuples on it are finished text.
    """
    out, todo = [], [value]
    while todo:
        at = todo.pop()
        if isinstance(at, tuple):
            out.append(at[0])
        elif isinstance(at, Number):
            out.append(number(at))
        elif isinstance(at, str):
            out.append(_quoted(at))
        elif isinstance(at, dict):
            members = sorted(at.items()) if ordered else at.items()
            inner = [x for i, (k, v) in enumerate(members) for x in (("," * (i > 0) + _quoted(k) + ":",), v)]
            todo += [("}",), *reversed(inner), ("{",)]
        elif isinstance(at, list):
            inner = [x for i, v in enumerate(at) for x in (("," * (i > 0),), v)]
            todo += [("]",), *reversed(inner), ("[",)]
        else:
            out.append(json.dumps(at))
    return "".join(out)


def _after_member(envelope: str | None, key: str) -> str | None:
    if envelope is None:
        return None
    after = _DECODER.raw_decode(envelope.lstrip(" \t\n\r"))[0]["after"]
    if isinstance(after, str):
        after = _DECODER.decode(after)
    return compact(after[key]) if key in after else None


def after_member(envelope: Column, key: str) -> Column:
    """A top-level member of an accepted envelope's after image, as JSON text.

    The last value counts for a repeated key.
    """
    @F.pandas_udf(T.StringType())
    def member(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _after_member(t, key), na_action="ignore")

    return member(envelope)


def _inner_envelope(text: str) -> str:
    top = _DECODER.raw_decode(text.lstrip(" \t\n\r"))[0]
    inner = top.get("payload")
    return compact(inner if isinstance(inner, dict) else top["schema"]["payload"])


@F.pandas_udf(T.StringType())
def inner_envelope(texts: pd.Series) -> pd.Series:
    """The envelope that a wrapped one holds under payload or schema.payload."""
    return texts.map(_inner_envelope, na_action="ignore")


def _by_value(number: str) -> str:
    # Decimal's own normalize() rounds to 28 digits.
    sign, digits, exponent = Decimal(number).as_tuple()
    text = "".join(map(str, digits)).lstrip("0")
    kept = text.rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(text) - len(kept)}" if kept else "0"


def _canonical(text: str | None) -> str | None:
    try:
        return compact(_DECODER.decode(text), _by_value, ordered=True)
    except (TypeError, ValueError):
        return text


@F.pandas_udf(T.BooleanType())
def same_value(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two JSON texts hold the same value, however numbers are spelled."""
    return left.map(_canonical, na_action="ignore") == right.map(_canonical, na_action="ignore")


def _plainly(number: str) -> str:
    text = f"{Decimal(number):f}"
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _in_plain_numbers(text: str) -> str:
    return compact(_DECODER.decode(text), _plainly)


@F.pandas_udf(T.StringType())
def plain_numbers(texts: pd.Series) -> pd.Series:
    """JSON texts whose numbers have no exponent and no closing zeros."""
    return texts.map(_in_plain_numbers, na_action="ignore")
