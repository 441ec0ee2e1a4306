"""Read Wikipedia XML abstract dumps from archives in the landing directory.

Spark's XML source cannot read inside a zip file, and it keeps the documents that precede a syntax error.
Here the task that extracts a dump only splits it into parts, at ``doc`` element boundaries. It closes the open
elements at each split and reopens them after the prolog, so the dump is well-formed if and only if all its
parts are. The materialized parts are then parsed in parallel across the cluster.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import chain
from xml.etree.ElementTree import ParseError, fromstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from reelyard.functions.text import DUMP_TITLE_PREFIX, strip_prefix
from reelyard.operators.sizing import ensure_parallelism
from reelyard.sources.archives import (
    NOTICE_COLUMNS,
    Member,
    MemberFormat,
    UnreadableMember,
    chunks,
    scan_archives,
    without_retracted,
)

DUMP_FILE_SUFFIX = "abstract.xml"
DOCUMENT_COLUMNS = ("title", "url", "abstract")

PART_BYTES = 256 << 10

_PARSED_SCHEMA = pa.schema(
    dict.fromkeys(NOTICE_COLUMNS + DOCUMENT_COLUMNS, pa.string())
    | {"retracts": pa.list_(pa.string())}
)

_QUOTED = rb"""\"[^"]*+"|'[^']*+'"""
_COMMENT_OR_INSTRUCTION = rb"<!--.*?-->|<\?.*?\?>"
_DOCTYPE = rb"""<!DOCTYPE(?:[^>"'[]|%b|\[(?:%b|%b|(?!<!--|<\?)[^]"'])*+\])*+>""" % (
    _QUOTED,
    _COMMENT_OR_INSTRUCTION,
    _QUOTED,
)
# Consecutive documents that contain only tags and text match as a single token, which keeps splitting fast.
_TOKEN = re.compile(
    rb"(?:<doc>[^<]*+(?:<(?![!?]|/?doc[\s/>])[^<]*+)*+</doc>\s*+)++|[^<]++|<!\[CDATA\[.*?\]\]>|%b|%b"
    rb"""|<(?P<end>/?)(?P<name>[^\s/<>!?]++)(?:[^<>"']++|%b)*+>"""
    % (_COMMENT_OR_INSTRUCTION, _DOCTYPE, _QUOTED),
    re.DOTALL,
)
_INCOMPLETE_TOKEN = re.compile(rb"<(?:!--|!\[CDATA\[|!DOCTYPE|\?|[^<]*+\Z)")

# Leading bytes that identify a UTF-16 document, with or without a byte order mark.
_WIDE_ENCODINGS = {
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_DECLARED_ENCODING = re.compile(rb"\A(<\?xml[^>]*?)\sencoding\s*=\s*(?:%b)" % _QUOTED)


def dump_format() -> MemberFormat:
    """Return the member format that splits a dump into standalone XML documents."""
    return MemberFormat(_is_dump, _split_into_parts, (("xml", pa.binary()),))


def read_dump_documents(
    files: DataFrame, title_prefix: str = DUMP_TITLE_PREFIX
) -> DataFrame:
    """Return one row per ``doc`` element of every dump in the landing ``files``, along with any scan notices."""
    return parse_parts(scan_archives(files, dump_format()), title_prefix)


def parse_parts(scanned: DataFrame, title_prefix: str = DUMP_TITLE_PREFIX) -> DataFrame:
    """Parse scanned XML parts into documents. All parts of a malformed dump are replaced by a single notice.

    Values are trimmed, empty strings become null, and ``title_prefix`` is stripped from titles.
    """
    parts = scanned.where("xml IS NOT NULL OR notice IS NOT NULL").select(
        *NOTICE_COLUMNS, "xml"
    )
    parsed = without_retracted(
        ensure_parallelism(parts, uneven_files=True).mapInArrow(
            _parse_batches, from_arrow_schema(_PARSED_SCHEMA)
        )
    )
    trimmed = {
        column: expr(rf"nullif(btrim({column}, ' \t\r\n'), '')")
        for column in DOCUMENT_COLUMNS
    }
    return parsed.withColumns(trimmed).withColumn(
        "title", strip_prefix("title", title_prefix)
    )


def _is_dump(name: str) -> bool:
    return name.endswith(DUMP_FILE_SUFFIX)


def _read_ascii_compatible_chunks(member: Member) -> Iterator[bytes]:
    """Read the member in chunks, transcoding UTF-16 to UTF-8 so that the markup is ASCII."""
    remaining_chunks = chunks(member)
    first_chunk = next(remaining_chunks, b"")
    if encoding := _WIDE_ENCODINGS.get(first_chunk[:2]):
        remaining_chunks = map(
            str.encode,
            codecs.iterdecode(chain([first_chunk], remaining_chunks), encoding),
        )
        first_chunk = _DECLARED_ENCODING.sub(rb"\1", next(remaining_chunks, b""))
    return chain([first_chunk], remaining_chunks)


def _tokens(member: Member) -> Iterator[re.Match]:
    remainder, buffer, buffer_size = b"", [], 0
    try:
        for chunk in chain(_read_ascii_compatible_chunks(member), [b""]):
            buffer.append(chunk)
            buffer_size += len(chunk)
            # Rescan only after the unparsed input has doubled, so that a very long token takes linear time.
            if chunk and buffer_size < len(remainder):
                continue
            text, position = b"".join([remainder, *buffer]), 0
            while token := _TOKEN.match(text, position):
                position = token.end()
                yield token
            remainder, buffer, buffer_size = text[position:], [], 0
            if remainder and not (chunk and _INCOMPLETE_TOKEN.match(remainder)):
                raise UnreadableMember(f"The XML cannot be read at {remainder[:40]!r}")
    except UnicodeError:
        raise UnreadableMember("The XML is not the UTF-16 that it starts as") from None


def _split_into_parts(member: Member) -> Iterator[tuple[bytes]]:
    prolog = None
    open_tags = []
    open_names = []
    buffer = []
    buffer_size = 0
    for token in _tokens(member):
        text, name = token[0], token["name"]
        if name and prolog is None:
            prolog = b"".join(buffer)
        buffer.append(text)
        buffer_size += len(text)
        if token["end"]:
            if open_names[-1:] != [name]:
                raise UnreadableMember(
                    f"The XML ends an element that is not open: {text[:40]!r}"
                )
            del open_tags[-1], open_names[-1]
        elif name and not text.endswith(b"/>"):
            open_tags.append(text)
            open_names.append(name)
        if buffer_size >= PART_BYTES and open_names and b"doc" not in open_names:
            yield (
                b"".join(
                    [*buffer, *(b"</%b>" % name for name in reversed(open_names))]
                ),
            )
            buffer, buffer_size = [prolog, *open_tags], 0
    yield (b"".join(buffer),)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            batch.filter(batch["xml"].is_null()).to_pylist(), _PARSED_SCHEMA
        )
        for part in batch.filter(batch["xml"].is_valid()).to_pylist():
            yield pa.RecordBatch.from_pylist(
                [part | row for row in _extract_documents(part)], _PARSED_SCHEMA
            )


def _extract_documents(part: dict) -> Iterator[dict]:
    try:
        tree = fromstring(part["xml"])
    except (ParseError, LookupError, ValueError) as error:
        yield {
            "notice": "unreadable",
            "detail": f"The XML cannot be read: {error}",
            "retracts": [part["member_name"]],
        }
        return
    for document in tree.iter("doc"):
        children = zip(DOCUMENT_COLUMNS, map(document.find, DOCUMENT_COLUMNS))
        yield {
            column: "".join(child.itertext())
            for column, child in children
            if child is not None
        }
