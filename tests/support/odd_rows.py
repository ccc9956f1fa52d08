"""Synthetic edge-case and malformed rows like those found in real inputs."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sylvamix.sources.tables import SCHEMAS
from tests.support.tables import like, read_input

FIRST_ID = 900_000_000_000
# This local time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

VALID_NUMBERS = ["7", " 7 ", "-.5", "+3.", "2.5E+03", "-0"]
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1d",
    "1 2",
    "１２",
    "\t1",
    "e",
    ".",
]
EMPTY_LINES = [None, "", ",,,", " "]


def plot(first="2000", area=(0, 1, 0, 0), soil=(1, *[0] * 39), cover="2") -> str:
    return ",".join(map(str, [first, *range(10, 100, 10), *area, *soil, cover]))


def connection(first="0", sent=100, label="benign.", service="web") -> str:
    return ",".join(map(str, [first, "tcp", service, "OK", sent, *[0] * 36, label]))


def page(
    text: str | None, title: str | None = "Odd", timestamp="2025-03-02T00:00:00Z"
) -> str:
    text_xml = "" if text is None else f'<text xml:space="preserve">{text}</text>'
    title_xml = "" if title is None else f"<title>{title}</title>"
    return f"<page>\n{title_xml}\n<revision><timestamp>{timestamp}</timestamp>\n{text_xml}</revision>\n</page>"


def make_export_xml(*pages: str) -> str:
    return "<export>\n<siteinfo></siteinfo>\n" + "\n".join(pages) + "\n</export>\n"


def make_edge_case_rows() -> dict[str, list[tuple]]:
    first_fields = VALID_NUMBERS + INVALID_NUMBERS
    plots = [
        *EMPTY_LINES,
        *map(plot, first_fields),
        *(plot(cover=cover) for cover in ["0", "8", "2.5", "3.0", "1e300", "7,,"]),
        plot(area=(0, 0, 0, 0)),
        plot(area=(0, "1.0", 1, 0)),
        plot(soil=[0] * 40),
    ]
    request_prefix = "2000,1,2,3,4,5,6,7,8,9,"
    codes = ["3,39", "4,0", "0,40", "-1,0", "0.5,0", "1.0,2e1", "1", "1,2,3", "1e300,0"]
    connections = [
        *EMPTY_LINES,
        *map(connection, first_fields),
        *(
            connection(label=label)
            for label in ["", "BENIGN.", " benign.", "😀.", "ﬁ."]
        ),
        *[connection(sent=3_000_000_000)] * 3,
        connection(service=""),
    ]
    timestamps = [
        "2025/3/9 2:30",
        "2025/2/30 1:00",
        "2025/3/1 24:00",
        "2025-3-1 1:00",
        "1970/1/1 0:00",
    ]
    readings = [
        *EMPTY_LINES,
        *(f"{first},60,0,0,0" for first in first_fields),
        *(f"170,60,{status},0,0" for status in ["0.9", "-0.9", "1", "-1", "x"]),
        *(f"170,60,0,0,0,{timestamp}" for timestamp in timestamps),
        "170,text,0",
        "170,60,0,0,0,2025/3/1 1:00,extra",
    ]
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "12 34 ab",
        "{{outer|{{inner|{{core}}}}}} kept [[File:x|thumb|see [[target|label]]]] {{open [[shut",
        "one&lt;!-- hidden\n--&gt;two &lt;b&gt;three&lt;/b&gt; 1 &lt; 2 &amp;lt;four&amp;gt;",
        "== Head ==\n'''bold''' it's Größe GRÖSSE étude étude 𠀅𠃄𠀆 𠀅𠃄 snake_case abc1",
    ]
    pages = [
        None,
        "<page><title>Cut</title><text>never closed",
        page("untitled words", None),
    ]
    pages += [page(text, f"Odd {index}") for index, text in enumerate(texts)]
    revisions_xml = make_export_xml(
        page("first version", "Story", "2025-03-01T00:00:00Z"),
        page("undated version", "Story", "yesterday"),
        page("tied alpha", "Tie"),
        page("tied omega", "Tie"),
        page("", "Odd 7", "2025-03-20T00:00:00Z"),
        page("impossible date", "Only", "2025-02-30T00:00:00Z"),
    )
    stale_revision_xml = make_export_xml(
        page("too old to return", "Odd 7", "2025-03-10T00:00:00Z")
    )
    exports = [
        (1, revisions_xml),
        (1, revisions_xml),
        (20, stale_revision_xml),
        (21, None),
        (22, revisions_xml[:-60]),
    ]

    def with_ids(values):
        return enumerate(values, FIRST_ID)

    def maybe_null(row_id, value):
        return value if row_id % 4 else None

    return {
        "cover_lines": list(with_ids(plots)),
        "cover_requests": [
            *(
                (i, maybe_null(i, DST_GAP_TIMESTAMP), request_prefix + code)
                for i, code in with_ids(codes)
            ),
            *(
                (FIRST_ID, DST_GAP_TIMESTAMP, request_prefix + code)
                for code in ["0,1", "0,2", "0,2", "9,9"]
            ),
            *((FIRST_ID, datetime(2025, 3, 20), line) for line in EMPTY_LINES),
        ],
        "cover_trees": [
            (0, 1, 0, None, None, None),
            (0, 2, None, None, None, 5),
            (0, 3, 10, None, [0, 2], None),
            (0, 6, None, None, None, 1),
            (0, 7, None, None, None, None),
        ],
        "connection_lines": [
            *(
                (i, maybe_null(i, 5), maybe_null(i + 1, DST_GAP_TIMESTAMP), line)
                for i, line in with_ids(connections)
            ),
            *((-i, None, None, connection(sent=5_000_000)) for i in (1, 2)),
        ],
        "reading_lines": [
            (i, maybe_null(i, 5), DST_GAP_TIMESTAMP, x) for i, x in with_ids(readings)
        ]
        * 2,
        "wiki_pages": [(i, maybe_null(i, "odd"), xml) for i, xml in with_ids(pages)],
        "wiki_dumps": [
            (FIRST_ID + day, datetime(2025, 3, day), xml) for day, xml in exports
        ],
        "wiki_searches": list(with_ids([None, "", "KEPT kept label", "{{kept}}"])),
        "stop_words": [(None,), ("two",), ("two",), (" three",)],
        "documents": [(i, text, "en", "odd", 0) for i, text in with_ids(texts)],
    }


def write_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy every input table from `source` to `target`, appending the edge-case rows."""
    edge_case_rows = make_edge_case_rows()
    for name in SCHEMAS:
        table = read_input(source, name)
        extended = pa.concat_tables([table, like(table, edge_case_rows.get(name, []))])
        pq.write_table(extended, target / f"{name}.parquet")
    return str(target)
