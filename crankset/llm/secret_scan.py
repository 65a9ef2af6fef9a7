"""Credentials in text, by known forms and by compression novelty.

Three known forms are matched by pattern.  Beyond them, each long string near a
sensitive word before it is measured: how many bytes does it add to a zstandard frame of
its surroundings, primed with a dictionary of usual code and identifiers?  Names
and prose repeat what is there already and cost little; keys cost nearly their
own entropy and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset.llm.common import in_slices

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

# What announces a credential: a sensitive word, or the id that belongs to a secret key.
SENSITIVE = re.compile(r"password|passwd|pwd|secret|token|key|credential|authorization|bearer|signature"
                       r"|(?-i:AKIA[A-Z0-9]{12,})", re.IGNORECASE | re.ASCII)
# A long unbroken string, or the short last line of an armoured key.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{20,}={0,2}|[A-Za-z0-9+/]{1,19}={0,2}(?=\s{1,2}-----END ))")
LEAST_LENGTH = 20
# Characters between a string and what announces it; harmless strings between them do not count.
DISTANCE = 40
SENSITIVE_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "authorization", "bearer", "signature",
                   "akia")

# What usually stands near keys without being one: code words and identifiers.
USUAL_CODE = b"""
import export default function return const static public private protected class interface extends
string integer boolean number object array list dict value values default config configuration settings
application environment production development database connection username password secret token
access_key secret_key api_key public_key private_key client_id client_secret session_id request_id
authorization bearer signature credential credentials certificate encryption decrypt encrypt
get_secret_value read_password_from_environment password_reset_token token_expiration_seconds
primary_key foreign_key keyboard_interrupt AbstractAuthenticationTokenFactory DefaultCredentialsProvider
http:// https:// localhost example.com application/json content-type user-agent 0123456789
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000
"""
SURROUNDINGS = 200
NOVEL_SHARE = 0.7


def novelty(before: str, found: str, after: str, packer: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that ``found`` adds to its surroundings, per byte of it."""
    around = len(packer.compress((before + after).encode()))
    return (len(packer.compress((before + found + after).encode())) - around) / len(found.encode())


def usual_code_packer() -> zstandard.ZstdCompressor:
    usual = zstandard.ZstdCompressionDict(USUAL_CODE, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=usual, write_content_size=False)


def novel_spans(text: str, known: list[tuple[int, int, int]],
                packer: zstandard.ZstdCompressor) -> Iterator[tuple[int, int]]:
    """Incompressible strings that stand near a sensitive word, outside ``known`` spans.

    A credential announces what follows it, so all lines of a key and all parts of
    a token are measured, however far they are from the word.  Strings that adjoin
    are no part of each other's surroundings: lines of one key would look usual there.
    """
    strings = [m.span() for m in UNBROKEN.finditer(text)]
    outside = list(strings)  # where the surroundings of each end and begin again
    for i in range(1, len(strings)):
        if strings[i][0] - strings[i - 1][1] <= 2:
            outside[i] = (outside[i - 1][0], strings[i][1])
    for i in reversed(range(1, len(strings))):
        if strings[i][0] - strings[i - 1][1] <= 2:
            outside[i - 1] = (outside[i - 1][0], outside[i][1])
    words, at = [m.end() for m in SENSITIVE.finditer(text)], 0
    announced = -DISTANCE - 1
    for (whole, end), (before, after) in zip(strings, outside):
        start = max([whole, *(e for s, _, e in known if s < end and whole < e)])
        while at < len(words) and words[at] <= start:
            announced, at = max(announced, words[at]), at + 1
        if start - announced <= DISTANCE:
            ending = end - whole < LEAST_LENGTH
            if start > whole and end - start < LEAST_LENGTH:
                announced = end  # known already
            elif ending or novelty(text[max(0, before - SURROUNDINGS):before], text[start:end],
                                   text[after:after + SURROUNDINGS], packer) >= NOVEL_SHARE:
                yield start, end
                announced = end
            else:
                announced += end - start
        while at < len(words) and words[at] <= end:
            announced, at = end, at + 1


def secret_spans(text: str, packer: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    """Spans (start, index in KINDS, end) in code points, in this order."""
    found = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in SENSITIVE_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
        found += [(start, 3, end) for start, end in novel_spans(text, list(found), packer)]
    return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.pandas_udf(SPANS)
def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    packer = usual_code_packer()
    for texts in in_slices(batches):
        yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t, packer)]
                         if t else [] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def _redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    packer = usual_code_packer()
    for texts in in_slices(batches):
        out = []
        for text in texts:
            parts, done = [], 0
            for start, _, end in secret_spans(text, packer) if text else ():
                if start >= done:
                    parts += [text[done:start], "[secret]"]
                done = max(done, end)
            out.append("".join(parts) + text[done:] if parts else text)
        yield pd.Series(out, dtype=object)


def find_secrets(text: Column) -> Column:
    """Credentials in a text: an array of (kind, start, end) by start, in code
    points, ``end`` exclusive.

    ``assign`` is a value of 8 or more characters given to a password, secret,
    token or API key, ``access`` an access key id, ``hex`` 32 or more lower-case
    hexadecimal digits, ``novel`` another incompressible string after a
    sensitive word.  Spans of different kinds may overlap.  Null and empty texts
    have none.
    """
    return _spans(text)


def redact_secrets(text: Column) -> Column:
    """The text with each credential replaced by ``[secret]``; null stays null."""
    return _redacted(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
