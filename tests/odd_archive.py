"""A small synthetic archive of feeds covering the edge cases that the schemas allow.

The data includes nulls, NaN, infinities, duplicates and strings with quotes, commas and line
breaks. Most tables are skewed, with about half of the rows sharing one key.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.sources.tables import SCHEMAS, get_table_path

EDGE_CASE_STRINGS = (
    "",
    " ",
    "NA",
    "null",
    "007",
    "7",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "Öst é",
    "it's\\",
)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def month(offset: int, start_year: int = 2018) -> dt.date:
    return dt.date(start_year + offset // 12, offset % 12 + 1, 1)


def write_archive(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write the given rows as a Parquet archive. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            get_table_path(str(folder), name),
        )
    return str(folder)


def write_edge_case_archive(folder: Path, seed: int = 0) -> str:
    feeds = _EdgeCaseFeeds(seed)
    return write_archive(folder, {name: getattr(feeds, name)() for name in SCHEMAS})


class _EdgeCaseFeeds(random.Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def key(self, hot_key: str, *other_keys: str):
        return (
            hot_key
            if self.random() < 0.5
            else self.maybe(self.choice(other_keys or EDGE_CASE_STRINGS))
        )

    def measure(self, value: float, allow_infinity: bool = True):
        draw = self.random()
        if draw < 0.01 and allow_infinity:
            return math.inf
        return math.nan if draw < 0.05 else self.maybe(round(value, 2))

    def numbered(self, rows: list) -> list:
        """Prepend increasing ids with gaps to the rows and return them in random order."""
        rows = [(3 * index + self.randrange(3), *row) for index, row in enumerate(rows)]
        self.shuffle(rows)
        return rows

    def weather_readings(self) -> list:
        batches = [
            day("2023-01-05"),
            day("2023-03-01"),
            day("2023-04-04"),
            day("2023-05-02"),
        ]
        rows = []
        for _ in range(900):
            month_offset = self.randrange(65)
            station = self.key("HUB")
            date = month(month_offset).replace(day=self.choice([1] * 20 + [15, 28]))
            tavg = (
                10
                + len(station or "")
                + 9 * math.sin(month_offset * math.pi / 6)
                + self.gauss(0, 1)
            )
            values = [
                tavg,
                tavg - self.uniform(2, 8),
                tavg + self.uniform(2, 8),
                *self.sample(range(99), 4),
            ]
            measures = (
                [None] * 7
                if self.random() < 0.04
                else [self.measure(value) for value in values]
            )
            rows.append((station, self.maybe(date), self.choice(batches), *measures))
        return [
            *rows,
            *rows[:40],
            ("old", month(3), batches[0], *[1.0] * 7),
            (None, None, day("2023-06-02"), *[None] * 7),
        ]

    def weather_stations(self) -> list:
        stations = ["HUB"] * 5 + [
            *EDGE_CASE_STRINGS[:9],
            *EDGE_CASE_STRINGS[:4],
            "old",
            "never",
            None,
        ]
        return self.numbered(
            [
                (station, "city", self.choice(["AA", "BB", "CC", "DD", "??", None]))
                for station in stations
            ]
        )

    def state_regions(self) -> list:
        return [
            ("AA", "Aa", "North"),
            ("AA", "Aa", "North"),
            ("BB", "B, b", "North"),
            ("CC", "Cc", ""),
            ("CC", None, "South"),
            ("DD", "Dd", None),
            (None, "Nowhere", "NA"),
        ]

    def _reports(
        self, num_rows: int, batches: Sequence[str], pseudo_state: str
    ) -> list:
        rows = []
        for _ in range(num_rows):
            offset = 9 if self.random() < 0.15 else self.randrange(70)
            state = self.key(
                "Hot",
                "HOT",
                "Öst é",
                "a,b",
                "two\nlines",
                "NA",
                "",
                "Empty",
                "Unknown",
                pseudo_state,
            )
            country = self.choice(["US"] * 12 + ["us", "Elsewhere", None])
            total = 40 * offset + self.randrange(-90, 60)
            date = day("2020-12-20") + dt.timedelta(offset)
            rows.append(
                (
                    day(self.choice(batches)),
                    country,
                    state,
                    self.maybe(date),
                    self.maybe(total),
                    self.maybe(offset),
                )
            )
        return rows

    def case_reports(self) -> list:
        rows = self._reports(
            420, ["2021-01-01", "2021-02-01", *["2021-03-01"] * 8], "Recovered"
        )
        # Every row of this batch is a correction, so it has no cleaned cases.
        corrections = [
            (day("2021-04-01"), "US", "Hot", day("2021-01-01"), total, 0)
            for total in (-1, -2)
        ]
        return self.numbered(rows + corrections)

    def vaccine_reports(self) -> list:
        return self.numbered(
            self._reports(
                200,
                ["2021-02-01", *["2021-03-01"] * 8, "2021-04-01"],
                "Indian Health Services",
            )
        )

    def risk_metrics(self) -> list:
        rows = [("UNITED STATES", "EMPTY", None, 0, None)]
        for _ in range(120):
            state = self.key(
                "HOT",
                "Hot",
                "ÖST É",
                "A,B",
                "TWO\nLINES",
                "NA",
                "",
                "z_total",
                "RECOVERED",
            )
            date = day("2020-12-10") + dt.timedelta(self.randrange(60))
            country = self.choice(["UNITED STATES"] * 9 + ["US", None])
            rows.append(
                (
                    country,
                    state,
                    self.maybe(date),
                    self.maybe(self.randrange(500, 900), 0.2),
                    self.measure(self.random()),
                )
            )
        return self.numbered(rows)

    def _sheet(
        self,
        batch: str,
        name: str,
        headers: Sequence[str | None],
        num_rows: int,
        ragged: bool = False,
    ) -> list:
        trends = [
            [self.gauss(0, 1) + slope * step for step in range(len(headers))]
            for slope in (0.0, 0.7, -0.3)
        ]
        rows = []
        for index in range(num_rows):
            scale, noise = self.uniform(-5, 5), self.choice([0.05, 0.3, 1])
            amounts = [
                round(scale * (point + self.gauss(0, noise)) + 50, 3)
                for point in self.choice(trends)
            ]
            if index % 5 == 4:
                amounts = [self.measure(amount) for amount in amounts[:-1]] + [None]
            cells = list(
                zip(
                    headers,
                    {7: [0.0] * 99, 8: [2.5] * 99, 11: [math.inf] * 99}.get(
                        index, amounts
                    ),
                    strict=False,
                )
            )
            if ragged and index % 3 == 0:
                cells = self.sample(cells, len(cells) - self.randrange(2))
            code = self.choice(
                [f"s{index}"] * 6
                + [None, "s1", "Month_Starting_Date", self.choice(EDGE_CASE_STRINGS)]
            )
            blanks = [("Unnamed: 9", None), (None, math.nan), ("2030-01-01", None)]
            rows.append(
                (
                    day(batch),
                    name,
                    "m",
                    code,
                    self.maybe(self.choice(EDGE_CASE_STRINGS), 0.2),
                    cells + blanks,
                )
            )
        return rows

    def matrix_rows(self) -> list:
        iso_dates = [str(month(offset)) for offset in range(9)]
        mixed_dates = [
            "3/1/2022",
            "2022-03-01 00:00:00",
            "2022-1-1",
            "02/01/2022",
            "2022-02-15",
            "2022-04-01",
            "12/1/2022",
        ]
        return self.numbered(
            self._sheet("2023-03-14", "big/é 1.csv", iso_dates, 60)
            + self._sheet(
                "2023-01-12", "PRICING and Purchasing.csv", mixed_dates, 14, ragged=True
            )
            + self._sheet("2023-01-12", "", iso_dates[:3], 6)
            + self._sheet("2023-01-12", "two dates.csv", iso_dates[:2], 5)
            + self._sheet("2023-01-12", "one date.csv", iso_dates[:1], 3)
            + self._sheet("2023-05-11", "total.csv", [*iso_dates, "Total"], 4)
            + self._sheet("2023-05-11", "unnamed.csv", [*iso_dates, None], 4)
            + self._sheet("2023-05-11", "impossible.csv", ["2022-02-30", *iso_dates], 4)
            + self._sheet("2023-05-11", "big/é 1.csv", iso_dates[2:], 9)
            + [
                (day("2023-05-11"), name, None, "bare", None, [])
                for name in ("no cells.csv", "big/é 1.csv")
            ]
        )

    def price_quotes(self) -> list:
        rows = []
        files = [
            ("2023-03-01", "big é%.csv", 13),
            ("2023-03-01", "", 2),
            ("2023-06-01", "a=b/c.csv", 3),
        ]
        for batch, name, num_tickers in [
            *files,
            ("2023-06-01", "repeats.csv", 2),
            ("2023-07-01", "bad.csv", 2),
        ]:
            for ticker in ["^QZ9X", *EDGE_CASE_STRINGS][:num_tickers]:
                for offset in self.sample(
                    [*range(25), *range(62, 75)], self.choice([4, 30, 30])
                ):
                    timestamp = str(
                        day("2023-01-01") + dt.timedelta(offset)
                    ) + self.choice(["", "T23:30:00-08:00", " 00:00+09"])
                    prices = [
                        self.measure(self.choice([0, *[self.uniform(9, 11)] * 15]))
                        for _ in range(2)
                    ]
                    rows.append(
                        (
                            self.maybe(ticker, 0.02),
                            self.maybe(timestamp, 0.02),
                            day(batch),
                            name,
                            *prices,
                        )
                    )
        duplicates = [
            ("X", "2023-01-02", day("2023-06-01"), "repeats.csv", price, 1.0)
            for price in (None, math.nan, 2.0)
        ]
        invalid_rows = [
            ("X", text, day("2023-07-01"), "bad.csv", 1.0, 1.0)
            for text in ("", "2023-1-5", "2023-02-30", "2023-02-30")
        ]
        return rows + duplicates + invalid_rows

    def _body(
        self, header: Sequence[str], dates: Sequence[str], ragged: bool = True
    ) -> str:
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
        )
        buffer.write(self.choice(["", newline]))
        writer.writerow(header)
        edge_cases = [
            "",
            ".",
            "NA",
            "NaN",
            "inf",
            "1e999",
            "1d",
            "0x10",
            "1,5",
            "1e2",
            "-.5",
            "+3.",
            "4\n2",
        ]
        for date in dates:
            cells = [
                self.choice([*[str(self.randrange(4))] * 4, self.choice(edge_cases)])
                for _ in header
            ]
            date_index = next(
                (index for index, name in enumerate(header) if name.lower() == "date"),
                0,
            )
            cells[date_index] = date
            if ragged:
                cells = self.choice(
                    [cells] * 8
                    + [[*cells, "9"], cells[: max(date_index + 1, len(cells) - 1)]]
                )
            writer.writerow(cells)
            buffer.write(self.choice([""] * 9 + [newline]))
        return self.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def lake_files(self) -> list:
        def sample_dates(count: int) -> list[str]:
            days = [
                day("2021-11-20") + dt.timedelta(offset)
                for offset in self.sample(range(0, 600, 10), count)
            ]
            return [
                self.choice([str(date), f"{date.year}-{date.month}-{date.day}"])
                for date in days
            ]

        quarters = [
            f"{year}Q{quarter}" for year in (2020, 2021) for quarter in (4, 1, 3, 2)
        ]
        bodies = {
            "macro/a é/wide.csv": self._body(
                ["DATE", *EDGE_CASE_STRINGS, "Date", "G"], sample_dates(20)
            ),
            "macro/a é/headed.csv": "DATE,bare\n",
            "macro/a é/only dates.csv": "DATE\n2019-01-01\n",
            "macro/a é/deeper/G.csv": self._body(["G", "DATE"], sample_dates(30)),
            "macro/b+%20/G.csv": self._body(["DATE", "G", "U"], sample_dates(50)),
            "macro/twice/G.csv": self._body(["DATE", "G"], sample_dates(50)),
            "macro/twice/G (1).csv": "DATE,G",
            "macro/repeated/G.csv": self._body(
                ["DATE", "G"], [*sample_dates(50), "2022-01-05", "2022-1-5"]
            ),
            "macro/gap/G.csv": self._body(["DATE", "G", "G"], [*sample_dates(40), ""]),
            "macro/misnamed/G.csv": self._body(["date", "G"], sample_dates(3)),
            "macro/empty/G.csv": "",
            "macro/absent/G.csv": None,
            "macro/blank/G.csv": "\r\n \n",
            "macro/no data/G.csv": "DATE,G\n",
            "dated/1/wide.csv": self._body(
                [*EDGE_CASE_STRINGS, "Date", "date"],
                [*sample_dates(55), "", "2022-01-31", "2022-01-31"],
            ),
            "dated/1/quarters.csv": self._body(["Date", "A"], quarters),
            "dated/1/twice.csv": self._body(["Date", "A", "A"], sample_dates(3)),
            "dated/2/wide.csv": self._body(["Date", "007", "new"], sample_dates(25)),
            "dated/2/headed.csv": "Date,A\n",
            "dated/3/wide.csv": self._body(["Date", "A"], sample_dates(5)),
            "dated/4/wide.csv": self._body(
                ["Date", "A"], ["2022-02-30", "22-01-01", "2022-01-01 00:00"]
            ),
            "quarterly/1/q.csv": self._body(
                ["date", "A", "B"], [*quarters, "", "2021-5-20", "2021Q1"]
            ),
            "quarterly/1/fifth.csv": self._body(["date", "A"], ["2021Q5", "2021Q1"]),
            "quarterly/2/q.csv": self._body(["Period", "A"], quarters),
            "quarterly/2/q.CSV": self._body(["date", "A"], quarters),
            "other/1/q.csv": self._body(["dAtE", "A"], quarters),
            "loose.csv": self._body(["date", "A"], quarters),
        }
        files = {f"raw-data/{path}": body for path, body in bodies.items()}
        outputs = [
            "dated/3/x.parquet",
            "dated/2/x.csv",
            "dated/1/deeper/x.parquet",
            "macro/a é/x.csv",
            "macro/gap/x.parquet",
        ]
        files |= dict.fromkeys(
            [
                *[f"transformed-data/{path}" for path in outputs],
                "cleaned-data/quarterly/1/q.parquet",
            ]
        )
        start = dt.datetime(2023, 3, 1, tzinfo=dt.UTC)
        hour_offsets = [-400, -1, 0, 1, 743, 744, 1500, 3000]
        return [
            (path, start + dt.timedelta(hours=self.choice(hour_offsets)), body)
            for path, body in files.items()
        ]

    def series_labels(self) -> list:
        codes = [*EDGE_CASE_STRINGS, "G", "s1", "unused", None]
        labels = [*EDGE_CASE_STRINGS, "Same", "SAME", "Date", None]
        feeds = ["price", "macro", "matrix", "dated", "quarterly"]
        return self.numbered(
            [
                (feed, self.choice(codes), self.choice(labels))
                for feed in feeds
                for _ in range(16)
            ]
        )

    def search_interest(self) -> list:
        rows = []
        for _ in range(1100):
            week = self.randrange(178)
            start = day("2020-01-05") + dt.timedelta(
                7 * week + self.choice([0] * 15 + [3])
            )
            scores = [
                self.maybe(
                    round(50 + 30 * math.sin(week * math.pi / 26) + self.gauss(0, 4))
                )
                for _ in range(3)
            ]
            rows.append(
                (
                    self.key("tools", *EDGE_CASE_STRINGS[:9]),
                    self.maybe(start),
                    month(self.randrange(3), 2023),
                    week,
                    *scores,
                )
            )
        redelivered_rows = [
            (category, start, day("2023-06-01"), index + self.randrange(2), *rest)
            for category, start, _, index, *rest in rows[:150]
        ]
        return rows + redelivered_rows + rows[:1] * 50

    def web_reports(self) -> list:
        names = ["conversion_dashboard.csv", "é totaltraffic_sources.csv"] * 3
        names += [
            "totaltraffic_sources conversion_dashboard",
            "Conversion_Dashboard.csv",
            "NA",
        ]
        rows = [
            (
                day("2023-07-01"),
                names[0],
                "only.example",
                month(0),
                None,
                1.0,
                1.0,
                1.0,
                None,
                None,
            )
        ]
        for _ in range(600):
            site = self.key(
                "bazaar.example",
                "Group Average",
                "bazaar.example-NA",
                *EDGE_CASE_STRINGS[:9],
            )
            period = self.maybe(month(self.randrange(16), 2021))
            channel = self.maybe(
                self.choice(
                    ["Direct", "Organic Search", "Paid Search", "Social", "direct", ""]
                )
            )
            traffic = self.choice(
                [
                    "<5,000.00",
                    "N/A",
                    "1,000",
                    "10",
                    "10.0",
                    "inf",
                    "",
                    None,
                    str(self.randrange(9999)),
                ]
            )
            measures = [self.measure(self.uniform(0, 1e8)) for _ in range(3)]
            segment = self.maybe(self.choice(EDGE_CASE_STRINGS), 0.3)
            rows.append(
                (
                    month(self.randrange(2), 2023),
                    self.choice(names),
                    site,
                    period,
                    segment,
                    *measures,
                    channel,
                    traffic,
                )
            )
        return self.numbered(rows)
