"""Secrets in texts: assigned credentials, access keys, long hex strings, and strings that do not compress.

The last kind is found by novelty: a string near a sensitive word is compressed
together with the code around it, by a compressor primed with common code and
identifiers. Ordinary names then cost a few bytes; random keys cost nearly all
of theirs, and are reported.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import in_parts, map_batches, read_table, texts

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make a nearby string worth weighing, and what may be such a string.
SENSITIVE = re.compile(r"key|token|secret|passw|pwd|auth|credential|bearer|private|signature|session|cookie|cert|salt|connection", re.IGNORECASE | re.ASCII)
# An equals sign parts a name from its value, unless it pads the end of a string.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16}")
STRING = re.compile(r"[A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# What is left of a key before its end mark may be too short to weigh.
# No run is tried again at another length, so that long rulers of plus signs cost no more than their length.
LAST_LINE = re.compile(r"""(?:\\[rn]|[\s"'+,])++([A-Za-z0-9+/]++={0,2}+)(?=(?:\\[rn]|[\s"'+,])*+-----END)""")
# Longer strings are weighed in pieces of at most PIECE characters.
NEAR, AROUND, PIECE = 64, 256, 512
# A string is novel when it costs this share of its length, and both letters and digits occur in it.
NOVEL = 0.7

REDACTED = "[secret removed]"

# What ordinary code and settings are made of.
DICTIONARY = """
import from return function const let var class def self public static void int string boolean null None True False
if else for while try except catch finally raise throw new this super async await yield lambda with as in not and or
config settings environment production development staging localhost database username password secret token api_key
client_id client_secret access_token refresh_token authorization bearer credentials private_key public_key certificate
connection_string session_cookie signature timestamp expires_in user_id account_id request response headers content-type
application/json http https www example com org net index main test tests utils helpers models views controllers services
getElementById addEventListener querySelector toString valueOf hasOwnProperty prototype constructor undefined console log
print println printf format length size count value values items keys name names first last next previous parent child
node element attribute property method parameter argument option default true false error warning info debug message
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 12345678 ffffffff deadbeef xxxxxxxx
YOUR_API_KEY_HERE REPLACE_ME CHANGE_ME placeholder dummy sample changeme the and that with this from which have
"""


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    primed = zstandard.ZstdCompressionDict(DICTIONARY.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)


def marginal_bytes(text: str, start: int, end: int) -> int:
    """How many bytes a string adds to the compressed form of the text around it."""
    around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode("utf-8", "surrogatepass")
    compress = _compressor().compress
    return len(compress(around + text[start:end].encode())) - len(compress(around))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; positions count code points and kinds index KINDS."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ("passw", "secret", "token", "api_key", "apikey")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans + _novel(text))


def _novel(text: str) -> list[tuple[int, int, int]]:
    """Novel strings near sensitive words, and those near a string found so, as the lines of a key are."""
    found, done = [], 0
    for word in SENSITIVE.finditer(text):
        low, high = max(done, word.start()), word.end() + NEAR
        while m := CANDIDATE.search(text, low, high + 16):
            low = done = STRING.match(text, m.start()).end()
            if _is_novel(text, m.start(), done):
                found.append((m.start(), 3, done))
                if last := LAST_LINE.match(text, done):
                    low = done = last.end(1)
                    found.append((last.start(1), 3, done))
                high = max(high, done + NEAR)
    return found


def _is_novel(text: str, start: int, end: int) -> bool:
    """Whether a string has letters and digits, and any piece of it is novel."""
    string = text[start:end]
    if not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)):
        return False
    parts, least = math.ceil(len(string) / PIECE), NOVEL * _density(string)
    cuts = [start + len(string) * i // parts for i in range(parts + 1)]
    return any(marginal_bytes(text, a, b) >= least * (b - a) for a, b in pairwise(cuts))


def _density(string: str) -> float:
    """The share of a byte that a random character of the string's alphabet is worth."""
    return 0.5 if re.fullmatch("[0-9a-fA-F-]+", string) else 0.75


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every row: an array of kind, start and end, in order of start, then kind.

    The whole text is searched; a missing text has no spans. Repeated rows give
    repeated results; other columns are ignored.
    """

    def scan(batch) -> dict:
        found = [find_secrets(t) for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "found": [[f"{KINDS[k]}:{s}:{e}" for s, k, e in spans] for spans in found]}

    rows = texts(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return map_batches(rows, scan, "doc_id bigint, found array<string>").withColumnRenamed("found", "spans")


def redact(text: str) -> str:
    """The text with each secret, and all that overlaps it, as one REDACTED."""
    parts, done = [], 0
    for start, _, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with the secrets in their texts replaced; a missing text stays missing."""

    def replace(batches):
        for batch in in_parts(batches):
            at = batch.schema.get_field_index("text")
            redacted = pa.array([t and redact(t) for t in batch["text"].to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), redacted)

    return docs.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the rule-based spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.startswith(f"{kind}:"))).cast("long")
    base = F.array_join(F.filter("spans", lambda s: ~s.startswith("novel:")), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(base, 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
        count("novel").alias("n_novel"),
    )
