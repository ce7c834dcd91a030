"""Parse XML documents into one row of raw text fields per ``Event`` element.

Spark's ``from_xml`` accepts trailing content after the root element and drops text around comments, so it cannot
distinguish well-formed exports from malformed ones. A strict parser runs on Arrow batches in the executors instead.
It only extracts text; the fields are interpreted in ``authsift.functions.event_fields``.
"""

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from authsift.operators.skew import lookup_join
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.chunks import Chunks
from authsift.sources.encodings import decode
from authsift.sources.files import split_by_size
from authsift.sources.storage import write_scratch_table
from authsift.sources.xml_segments import split_into_segments

# Text values are trimmed. Data elements are listed in reverse document order, with lowercased names.
RECORD_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "is_event": pa.bool_(),
        "raw_event": pa.string(),
        "id_text": pa.string(),
        "time_text": pa.string(),
        "computer": pa.string(),
        "user_element": pa.string(),
        "ip_element": pa.string(),
        "data_names": pa.list_(pa.string()),
        "data_values": pa.list_(pa.string()),
    }
)
EMPTY_TEXT_FIELDS = ("", "", "", "", "", [], [])
ROWS_PER_BATCH = 5_000

EVENT_TAG = re.compile(
    r"""<(?:!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>|(/?)Event(?=[\s/>])(?:[^>"']+|"[^"]*"|'[^']*')*+>)""",
    re.DOTALL,
)


def parse_document_records(
    files_df: DataFrame, keep_cols: Sequence[str], with_raw: bool = False
) -> DataFrame:
    """Return ``keep_cols`` and the ``RECORD_SCHEMA`` fields for each event in ``content``, at any nesting depth.

    A file without events produces one row with ``is_event`` false. If the file is undecodable or malformed,
    that row's ``problem`` holds the error. Large files referenced by ``location`` are split across tasks.
    """
    small_df, large_df = split_by_size(files_df)
    records_df = _parse_and_explode(
        small_df,
        "content",
        keep_cols,
        partial(_parse_document, with_raw=with_raw),
        arrange=_defer_non_event_rows,
    )
    if large_df is None:
        return records_df
    return union(
        [
            records_df,
            parse_chunked_records(Chunks.of_files(large_df, keep_cols), with_raw).drop(
                "location"
            ),
        ]
    )


def parse_chunked_records(chunks: Chunks, with_raw: bool = False) -> DataFrame:
    """Parse chunked files like ``parse_document_records``. Records are materialized, so parsing runs only once.

    Events, malformed files and empty files are separate union branches, so filtering for one prunes the other two.
    """
    (segments_df, nesting_errors_df), keys = split_into_segments(chunks), chunks.keys
    parsed_df = _parse_and_explode(
        segments_df, "content", keys, partial(_parse_document, with_raw=with_raw)
    )
    records_df = write_scratch_table(union([parsed_df, nesting_errors_df]), "records")
    has_error = F.col("problem").isNotNull()
    malformed_df = materialize(
        records_df.where(has_error)
        .groupBy(*keys)
        .agg(F.min("problem").alias("problem"))
    )
    events_df = lookup_join(
        records_df.where("is_event").drop("problem"),
        malformed_df.select(*keys),
        keys,
        "anti",
    )
    empty_files_df = (
        records_df.groupBy(*keys)
        .agg(F.count_if(has_error | F.col("is_event")).alias("found"))
        .where("found = 0")
    )
    non_events_df = union([malformed_df, empty_files_df.drop("found")]).withColumn(
        "is_event", F.lit(False)
    )
    return union([events_df, non_events_df]).select(records_df.columns)


def parse_message_records(
    messages_df: DataFrame,
    xml_col: str,
    keep_cols: Sequence[str],
    with_raw: bool = False,
) -> DataFrame:
    """Parse ``xml_col`` as a single event, returning exactly one ``RECORD_SCHEMA`` record per input row.

    For invalid messages, ``problem`` holds the error and ``raw_event`` holds the text regardless of ``with_raw``.
    """
    return _parse_and_explode(
        messages_df, xml_col, keep_cols, partial(_parse_message, with_raw=with_raw)
    )


def find_malformed_documents(
    files_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` record per malformed file, with its leniently decoded text in ``raw_event``.

    No element trees are built, so this is much cheaper than running ``parse_document_records`` or persisting its result.
    """
    return _parse_and_explode(files_df, "content", keep_cols, _report_if_malformed)


def find_malformed_file_chunks(chunks: Chunks) -> Chunks:
    """Return the chunks of malformed files. Each file is validated in parallel without building element trees."""
    segments_df, nesting_errors_df = split_into_segments(chunks)
    malformed_keys_df = (
        union([find_malformed_documents(segments_df, chunks.keys), nesting_errors_df])
        .select(chunks.keys)
        .distinct()
    )
    return chunks.only(materialize(malformed_keys_df))


def _parse_and_explode(
    df: DataFrame,
    xml_col: str,
    keep_cols: Sequence[str],
    parse: Callable[..., list[tuple]],
    arrange: Callable = iter,
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, records = [], []
            for index, content in enumerate(batch[xml_col]):
                row_records = parse(content.as_py())
                records += row_records
                source_indices += [index] * len(row_records)
                if len(records) >= ROWS_PER_BATCH or (
                    records and index == len(batch) - 1
                ):
                    passthrough_arrays = [
                        batch[name].take(source_indices) for name in keep_cols
                    ]
                    parsed_arrays = pa.array(
                        records, pa.struct(RECORD_SCHEMA)
                    ).flatten()
                    yield pa.record_batch(
                        passthrough_arrays + parsed_arrays,
                        names=[*keep_cols, *RECORD_SCHEMA.names],
                    )
                    source_indices, records = [], []

    def parse_with_gc_disabled(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Parse with cyclic GC disabled. Element trees have no cycles, and GC would take a third of the runtime."""
        gc.disable()
        try:
            yield from arrange(parse_batches(batches))
        finally:
            gc.enable()

    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *from_arrow_schema(RECORD_SCHEMA)]
    )
    return df.select(*keep_cols, xml_col).mapInArrow(parse_with_gc_disabled, schema)


def _defer_non_event_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer non-event rows until they fill a batch.

    This clusters them in a few Parquet pages, so queries for errors can skip the rest. Partitioning the table
    would have the same effect, but would force every task to sort its events.
    """
    buffer = []
    for batch in batches:
        yield batch.filter(batch["is_event"])
        if non_events := batch.filter(pc.invert(batch["is_event"])):
            buffer.append(non_events)
        if sum(map(len, buffer)) >= ROWS_PER_BATCH:
            yield from buffer
            buffer = []
    yield from buffer


def _parse_document(content: str | bytes | None, with_raw: bool) -> list[tuple]:
    try:
        text = decode(content)
        events = list(_parse_xml(text).iter("Event"))
    except (ElementTree.ParseError, UnicodeError) as error:
        return [(str(error), False, None, *EMPTY_TEXT_FIELDS)]
    raw_events = _extract_raw_events(text, events) if with_raw else [None] * len(events)
    records = [
        (None, True, raw, *_extract_text_fields(event))
        for event, raw in zip(events, raw_events, strict=True)
    ]
    return records or [(None, False, None, *EMPTY_TEXT_FIELDS)]


def _parse_message(text: str | None, with_raw: bool) -> list[tuple]:
    try:
        root = _parse_xml(text or "")
    except ElementTree.ParseError as error:
        return [(str(error), False, text, *EMPTY_TEXT_FIELDS)]
    if root.tag != "Event":
        return [(f"root element is {root.tag}", False, text, *EMPTY_TEXT_FIELDS)]
    return [(None, True, text if with_raw else None, *_extract_text_fields(root))]


def _report_if_malformed(content: str | bytes | None) -> list[tuple]:
    try:
        _check_well_formed(decode(content))
    except (ElementTree.ParseError, UnicodeError) as error:
        return [(str(error), False, decode(content, lenient=True), *EMPTY_TEXT_FIELDS)]
    return []


def _check_well_formed(text: str) -> None:
    """Raise ``ParseError`` if the XML is malformed, without building an element tree."""
    parser = ElementTree.XMLParser(target=object())
    parser.feed(text)
    parser.close()


def _parse_xml(text: str) -> ElementTree.Element:
    root = ElementTree.fromstring(text)
    if "xmlns" in text or "<xml:" in text:
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
    return root


def _extract_text_fields(event: ElementTree.Element) -> tuple:
    system = _first_child_or_empty(event, "System")
    event_data = _first_child_or_empty(event, "EventData")
    time_created = _first_child_or_empty(system, "TimeCreated")
    data_elements = event_data.findall("Data")[::-1]
    return (
        system.findtext("EventID", "").strip(),
        (time_created.get("SystemTime") or time_created.text or "").strip(),
        system.findtext("Computer", "").strip(),
        event_data.findtext("TargetUserName", "").strip(),
        event_data.findtext("IpAddress", "").strip(),
        [element.get("Name", "").lower() for element in data_elements],
        [(element.text or "").strip() for element in data_elements],
    )


def _first_child_or_empty(parent: ElementTree.Element, tag: str) -> ElementTree.Element:
    child = parent.find(tag)
    return ElementTree.Element(tag) if child is None else child


def _extract_raw_events(text: str, events: list[ElementTree.Element]) -> list[str]:
    """Return each event's source XML, re-serialized if it could depend on declarations outside the event."""
    if _has_declarations(text):
        return list(map(_serialize_event, events))
    return [text[start:end] for start, end in _find_event_spans(text)]


def _serialize_event(event: ElementTree.Element) -> str:
    """Serialize an event without namespaces, using an explicit stack because nesting depth is unbounded."""
    parts, stack = [], [event]
    while stack:
        if isinstance(item := stack.pop(), str):
            parts.append(item)
            continue
        names = sorted(item.attrib, key=lambda name: "}" not in name)
        attributes = {
            name.rpartition("}")[2]: quoteattr(item.get(name)) for name in names
        }
        parts += [
            "<",
            item.tag,
            *(f" {name}={value}" for name, value in attributes.items()),
            ">",
            _escape_text(item.text),
        ]
        stack += [
            f"</{item.tag}>{'' if item is event else _escape_text(item.tail)}",
            *reversed(item),
        ]
    return "".join(parts)


def _escape_text(text: str | None) -> str:
    return escape(text or "", {"\r": "&#13;"})


def _has_declarations(text: str) -> bool:
    """Return whether an event could depend on entities or namespace prefixes declared outside it."""
    return "<!DOCTYPE" in text or "xmlns:" in text or "<xml:" in text


def _find_event_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each event in a well-formed document, sorted by start offset."""
    spans, open_starts = [], []
    for match in EVENT_TAG.finditer(text):
        if match[1] == "":
            open_starts.append(match.start())
        if match[1] == "/" or (match[1] == "" and match[0].endswith("/>")):
            spans.append((open_starts.pop(), match.end()))
    return sorted(spans)
