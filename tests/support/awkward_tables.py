"""Edge-case rows to append to the smallest tables. All rows are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citerate.sources.tables import SCHEMAS

# IDs this large lose precision when cast to floating point.
_FIRST_ID = 2**62 + 1
_INT_MAX = 2**31 - 1
_CSV_LINE_TEMPLATE = (
    "{},7,45,3,1,Agent,4,Tiers,8,Trajet,0.25,0,2,1.1,600.5,660.55,False"
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending edge-case rows."""
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS}
    factory = _EdgeCaseRowFactory(tables)
    for name, table in tables.items():
        rows = getattr(factory, name, list)()
        records = [dict(zip(table.column_names, row)) for row in rows]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")


def _timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(hours=hour)


def _assign_ids(rows: list[tuple]) -> list[tuple]:
    return [(_FIRST_ID + i, *row) for i, row in enumerate(rows)]


class _EdgeCaseRowFactory:
    """Generate edge-case rows, with one method per table returning tuples in column order."""

    def __init__(self, tables: dict[str, pa.Table]):
        self._random = random.Random(7)
        self._words = tables["word_vectors"]["word"].to_pylist()[:60]
        self._vector = [self._random.gauss(0, 0.05) for _ in range(384)]
        self._shared = self._text(12)

    def _text(self, n_words: int, separators: tuple[str, ...] = (" ",)) -> str:
        choice = self._random.choice
        return "".join(
            choice(self._words) + choice(separators) for _ in range(n_words)
        ).rstrip(" ")

    def _texts(self) -> list[str | None]:
        return [
            None,
            "",
            " \n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
            "12 345,6",
            self._shared,
            self._shared.upper(),
            f"{{context}} {{history}} %s $1 \\ {self._text(4)}",
            f"\x1f{self._text(5)}\N{ZERO WIDTH SPACE}",
            "\N{GRINNING FACE}" * 700 + " " + self._text(3),
            self._text(300, (" ", " ", " ", "\n", "\n\n", "\n\n\n", "\r\n", "  ")),
            self._text(1500),
        ]

    def _vectors(self) -> list[list[float | None] | None]:
        tail = self._vector[1:]
        invalid = [
            None,
            [],
            tail,
            [None, *tail],
            *([x, *tail] for x in (math.nan, -math.inf)),
        ]
        scaled = [
            [value * factor for value in self._vector] for factor in (0, 1e-25, 7, 1e25)
        ]
        return [*invalid, [math.inf, *tail], *scaled, *[self._vector] * 40]

    def doc_files(self) -> list[tuple]:
        pages = "\f".join(text or "" for text in self._texts()).encode()
        names = ["_a", ".b", "", "c%20d", "é: [x]*?#+", "sub/e", "f.pdf/g", "h\n"]
        # Synthetic corrupt file contents.
        contents = [
            None,
            b"",
            b"\f",
            b"ok\xff",
            b"\xed\xa0\x80",
            b"\xc0\x80",
            b"\xef\xbb\xbfa\0",
        ]
        return [
            ("data/many_pages.pdf", pages),
            *((f"data/{name}.pdf", self._shared.encode()) for name in names),
            *(
                (path, pages)
                for path in ("data/i.PDF", "Data/j.pdf", "x/data/k.pdf", "data.pdf")
            ),
            *((f"data/odd_{i}.pdf", content) for i, content in enumerate(contents)),
        ]

    def file_changes(self) -> list[tuple]:
        new_content = self._text(200).encode()
        shared_content = self._shared.encode()
        changes = [
            ("data/_a.pdf", "put", shared_content, 1),
            ("data/.b.pdf", "delete", new_content, 5),
            ("data/.b.pdf", "put", new_content, 4),
            ("data/c%20d.pdf", "delete", None, 2),
            ("data/c%20d.pdf", "put", new_content, 2),
            ("data/many_pages.pdf", "put", new_content, 1),
            ("data/many_pages.pdf", "put", b"\xff", 2),
            ("data/odd_0.pdf", "put", new_content, 1),
            ("data/absent.pdf", "delete", None, 1),
            ("data/sub/e.pdf", "put", new_content, 1),
            *(
                ("data/busy.pdf", "put", (new_content, shared_content, None)[n % 3], n)
                for n in range(20)
            ),
        ]
        rows = _assign_ids(
            [
                (*change, _timestamp_at_hour(hour), _timestamp_at_hour(99 - hour))
                for *change, hour in changes
            ]
        )
        return rows + rows[:5]

    def doc_pages(self) -> list[tuple]:
        reloaded_pages = [
            (None, None, title, self._shared) for title in (None, "b", "a")
        ]
        other_page = [("s", 1, title, self._shared) for title in (None, "t")]
        edge_case_pages = [("s", 0, "", text) for text in self._texts()]
        rows = _assign_ids(edge_case_pages + reloaded_pages + other_page)
        return rows + rows[-8:]

    def passages(self) -> list[tuple]:
        metadata = [
            (None, None, None),
            (None, 3, None),
            ("", None, None),
            (None, None, "t"),
        ]
        texts = [self._shared, None, ""]
        rows = [
            (*metadata[i % 4], texts[i % 3], "base-384", vector)
            for i, vector in enumerate(self._vectors())
        ]
        other_encoder_rows = [
            ("s", 1, None, self._shared, name, self._vector)
            for name in (None, "BASE-384")
        ]
        return _assign_ids(rows + other_encoder_rows)

    def questions(self) -> list[tuple]:
        rows = _assign_ids(
            [
                (text, _timestamp_at_hour(0), _timestamp_at_hour(1))
                for text in self._texts() + [self._shared] * 15
            ]
        )
        return rows + rows[:6]

    def query_vectors(self) -> list[tuple]:
        # Exclude the largest vector: all distances from it tie at floating-point precision.
        bounded_vectors = [v for v in self._vectors() if not v or abs(v[-1]) < 1e9]
        return _assign_ids([(vector,) for vector in bounded_vectors])

    def embeddings(self) -> list[tuple]:
        short_vectors = [
            [1.0],
            [1.0],
            [2.0, -0.0],
            [2.0, 0.0],
            [math.nan],
            [None],
            [],
            None,
            [1.0] * 3,
        ]
        return _assign_ids(
            [(vector,) for vector in short_vectors + [[0.125] * 64] * 250]
        )

    def chat_turns(self) -> list[tuple]:
        def make_turns(*texts: str | None, role: str = "user") -> list[tuple]:
            return [(role, text) for text in texts]

        # Synthetic chat turns.
        conversations = [
            make_turns("EXIT", self._shared),
            make_turns("exit ", "quit\n", None, "", "Quit", self._shared),
            make_turns("exit", None, role="system")
            + make_turns("quit", role="assistant")
            + make_turns(*self._texts()),
            make_turns(self._shared)
            + make_turns(None, role="assistant")
            + make_turns("a")
            + make_turns("b", role="system"),
            make_turns(*(self._text(3) for _ in range(270))),
        ]
        rows = [
            (_FIRST_ID + conv_index, turn, *message)
            for conv_index, messages in enumerate(conversations)
            for turn, message in enumerate(messages)
        ]
        keys_with_gaps = [(-1, 0), (-1, 1), (-1, 3), (-1, 2**62), (-2, 1), (-2, 2)]
        rows += [(*key, "user", self._shared) for key in keys_with_gaps]
        return [
            (*row, _timestamp_at_hour(0), _timestamp_at_hour(1))
            for row in rows + rows[::7]
        ]

    def documents(self) -> list[tuple]:
        return _assign_ids(
            [(text, "fr", None, 0) for text in self._texts() + [self._shared] * 5]
        )

    def benchmark(self) -> list[tuple]:
        return _assign_ids(
            [(text,) for text in (None, "", "42", self._shared, "zzzzqq")]
        )

    def motor_contracts(self) -> list[tuple]:
        fleet = (
            3,
            93,
            2,
            20,
            "Agent",
            6,
            "Tiers",
            8,
            "Trajet",
            0.1,
            0,
            1,
            1.4,
            50.01,
            70.01,
            True,
        )
        exactly_on_target = (-5, 83, *fleet[2:12], 1.25, 400.08, 500.1, None)
        offsetting_rows = [
            (-6, 88, *fleet[2:13], 100.0, 200.0, False),
            (-6, 40, *fleet[2:14], -200.0),
        ]
        boundary_rows = [
            (None, _INT_MAX, _INT_MAX, -_INT_MAX, "", 0, "\N{GRINNING FACE}"),
            (None, _INT_MAX, -_INT_MAX, -_INT_MAX, "None", 0, "\N{FULLWIDTH TILDE}"),
        ]
        return _assign_ids(
            [(), exactly_on_target, *offsetting_rows, *boundary_rows, *[fleet] * 300]
        )

    def contract_lines(self) -> list[tuple]:
        # Synthetic CSV corruption, as (old, new) substitutions in the template line.
        replacements = [
            ("Agent", '"a,""b"""'),
            ("Agent", 'a"b'),
            ("Agent", '"a"b'),
            ("Agent", ' "a"'),
            ("Agent", '"a'),
            ("Agent", '""'),
            ("Agent", '""""'),
            ("Agent", " a\r"),
            ("Agent", '"' + 'x""' * 50_000 + '"'),
            *(
                ("45", age)
                for age in ("+45", " 45", "4.0", "-0", "007", '"45"', "2147483648", "٤")
            ),
            *(("0.25", ratio) for ratio in ("1e3", ".5", "5.", "NaN", "-3", "9" * 400)),
            *(
                ("False", flag)
                for flag in ("tRuE", "1", "", "False,", "False\r", "False\r\r")
            ),
        ]
        lines = [
            _CSV_LINE_TEMPLATE.replace(*pair, 1).format(900 + n)
            for n, pair in enumerate(replacements)
        ]
        lines += [
            _CSV_LINE_TEMPLATE.format(key)
            for key in ("", 2**63, 2**63 - 1, 1, "01", '"contract_id"')
        ]
        lines += [
            _CSV_LINE_TEMPLATE.format(1)[:-6],
            None,
            "",
            "\r",
            "," * 100_000 + '""',
        ]
        return _assign_ids([("odd.csv", line) for line in lines])

    def tree_nodes(self) -> list[tuple]:
        def make_leaf(tree_id: int, node_id: int, value: float, cover: int) -> tuple:
            return (tree_id, node_id, -0.5, "", 0.0, [], 7, 9, value, cover)

        return [
            make_leaf(500, 3, 0.002, 10),
            (700, 5, -0.5, "usage", 0.0, ["None", ""], 9, 7, 0.0, 10),
            make_leaf(700, 7, 0.001, 9),
            make_leaf(700, 9, -0.03, 1),
        ]

    def feature_catalog(self) -> list[tuple]:
        return _assign_ids([("zone_geo", "", None, ""), ("Canal", "x", "y", "z")])
