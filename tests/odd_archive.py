"""Generate a small archive of edge-case rows. All data, including the malformed text, is synthetic.

Keys are drawn from small pools so that duplicates, ties and near matches are common. The data is skewed:
one mother in the first survey accounts for about a third of all records.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from kinfold.sources.archive import INDICATOR_YEARS, SOURCE_COLUMNS

SURVEY_FILE_CODES = {
    1: "AAIR61",
    2: "BBIR62",
    3: "CCIR60",
    4: "AAIR61",
    5: "DDIR69",
    11: "AAIR51",
    12: "EEIR7a",
    -7: "BBIR41",
}
SURVEYS = list(SURVEY_FILE_CODES)
HOUSEHOLDS = ["   1  1", "   1  2", "1  1", "   2 10", "é 1  1", "😀 3", "N/A", "    "]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "?",
    "N/A",
    " 1",
    "01 ",
    "1.0",
    "-1",
    "+1",
    "1\n",
    "\t1",
    "١",
    "0000000001",
    "000000001",
    "1 1",
]
EDGE_CASE_KEYS = [None, "", "  ", "N/A", " N/A", "ab", "\t"]
EDGE_CASE_TEXTS = [
    'a,"b"',
    "back\\slash\\",
    '""',
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "#1",
    "naïve 😀",
    "None",
    " x ",
]
LABELS = [
    None,
    "",
    "   ",
    "---",
    "Government hospital",
    " government  HOSPITAL",
    "Hospital, government",
    "Government hospital NA",
    "Government hospital na",
    "NA - Government hospital",
    " na - shop",
    "Church hospital",
    "Congo clinic",
    "No treatment",
    "Clinique PRIVÉE",
    "clinique",
    "Private pharmacy 2",
    "Had fever\tlately",
    'Other, "not listed"',
]
FLAGS = ["1", "1", "0", "0", " 1", "01", "2", "yes", "", None]
RECORD_VARIABLES = {
    "REC21": ["CASEID", "BIDX", "B3", "B4", "B5", "B7", "B8", "B16"],
    "REC01": ["CASEID", "V005", "V012", "V024", "V025", "V106", "V190"],
    "REC11": ["CASEID", "V157"],
    "REC41": ["CASEID", "MIDX", "M14", "M15", "M19"],
    "REC43": [
        "CASEID",
        "HIDX",
        "H22",
        "H31",
        "H31B",
        "H31C",
        "H32A",
        "H32B",
        "H32Z",
        "H32XX",
    ],
    "RECML": ["CASEID", "IDXML", "ML0", "ML13A", "ML13B"],
    "RECH0": ["HHID", "HV025"],
    "RECH1": ["HHID", "HVIDX", "HV105"],
    "RECH2": ["HHID", "HV206", "HV227", "HV270"],
    "RECH3": ["HHID", "HV270", "SH01", "SH02", "SHNOTE"],
}


class ArchiveDataGenerator(random.Random):
    """Random generator for archive field values, keys and rows."""

    def one(self, *options):
        return self.choice(options)

    def cell(self, *typical_values) -> str | None:
        return (
            self.choice(EDGE_CASE_CELLS)
            if self.random() < 0.15
            else str(self.choice(typical_values))
        )

    def hhid(self) -> str | None:
        return self.choice(EDGE_CASE_KEYS if self.random() < 0.08 else HOUSEHOLDS)

    def caseid(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_KEYS)
        return self.choice(HOUSEHOLDS) + self.one("  1", "  2", "  1 ")

    def index(self) -> str | None:
        return (
            self.one(*EDGE_CASE_KEYS, "01", "10", "9")
            if self.random() < 0.15
            else self.one("1", "2", "3")
        )

    def moment(self) -> datetime:
        start = datetime(2015, 6, 1, tzinfo=timezone.utc)
        return start + timedelta(
            hours=self.one(0, 12, 24, 168, 192, 2000),
            microseconds=self.one(0, 0, 1, -1),
        )

    def child(self, index_column: str) -> dict:
        if self.random() < 0.33:
            return {
                "survey_id": 1,
                "caseid": "   1  1  1",
                index_column: str(self.randrange(60)),
            }
        return {
            "survey_id": self.choice(SURVEYS[:-1]),
            "caseid": self.caseid(),
            index_column: self.index(),
        }

    def table(self, num_rows: int, row_factory, copies: int = 0) -> list[dict]:
        """Generate rows with unique IDs in random order, then append `copies` exact duplicates."""
        rows = [
            {"row_id": row_id, **row_factory()}
            for row_id in self.sample(range(-20, 10 * num_rows), num_rows)
        ]
        return rows + self.choices(rows, k=copies)


def _generate_record_tables(rng: ArchiveDataGenerator) -> dict[str, list[dict]]:
    def make_sampling_fields(prefix: str) -> dict:
        return {
            "survey_id": rng.choice(SURVEYS),
            f"{prefix}001": rng.cell(1, 2, 5, 10, 5000),
            f"{prefix}005": rng.cell(0, 500_000, 1_000_000, 1_234_567, 999_999_999),
            f"{prefix}024": rng.cell(1, 2, 3),
            f"{prefix}025": rng.cell(1, 2, 2, 3),
        }

    def make_woman() -> dict:
        answers = dict(
            v008=rng.cell(1300, 1310),
            v012=rng.cell(20, 30),
            v106=rng.cell(0, 1, 9),
            v190=rng.cell(1, 5, 6),
        )
        return dict(
            make_sampling_fields("v"), caseid=rng.caseid(), v003=rng.index(), **answers
        )

    def make_member() -> dict:
        answers = dict(
            hv101=rng.choice(EDGE_CASE_TEXTS),
            hv104=rng.cell(1, 2),
            hv105=rng.cell(3),
            hv112=rng.choice(EDGE_CASE_TEXTS),
        )
        return dict(
            survey_id=rng.choice(SURVEYS), hhid=rng.hhid(), hvidx=rng.index(), **answers
        )

    def make_birth() -> dict:
        survival_fields = dict(
            b3=rng.cell(1180, 1181, 1200, 1240, 1288, 1299, 1300, 1305),
            b5=rng.cell(1, 1, 0),
            b7=rng.cell(0, 1, 12, 60),
        )
        answers = dict(
            b0=rng.cell(0, 1),
            b4=rng.cell(1, 2),
            b8=rng.cell(0, 1, 4, 5),
            b16=rng.cell(0, 1, 2, 7),
        )
        return dict(
            rng.child("bidx"), loaded_at=rng.moment(), **survival_fields, **answers
        )

    def make_health_record() -> dict:
        row = dict(
            rng.child("hidx"), batch=rng.one(0, 0, 0, 1, 1, 4), loaded_at=rng.moment()
        )
        # Survey 2 never reports fever; survey 3 reports it only in correction batches.
        no_fever = row["survey_id"] == 2 or (
            row["survey_id"] == 3 and row["batch"] == 0
        )
        if rng.random() < 0.8:
            row["h22"] = "0" if no_fever else rng.cell(0, 1, 1, 8)
            row.update({name: rng.cell(0, 1, 7, 8) for name in ("h31", "h31b", "h31c")})
            row.update(
                {
                    name: rng.cell(0, 0, 1)
                    for name in (*SOURCE_COLUMNS[:3], SOURCE_COLUMNS[-1])
                }
            )
        return row

    return {
        "households": rng.table(
            70, lambda: dict(make_sampling_fields("hv"), hhid=rng.hhid())
        ),
        "members": rng.table(160, make_member),
        "women": rng.table(260, make_woman),
        "births": rng.table(900, make_birth),
        "child_health": rng.table(900, make_health_record, copies=60),
    }


def _generate_file_lines(
    rng: ArchiveDataGenerator, record_type: str
) -> list[tuple[int, str]]:
    def make_field(name: str) -> str:
        if name in ("CASEID", "HHID") or "IDX" in name:
            return {"CASEID": rng.caseid, "HHID": rng.hhid}.get(name, rng.index)() or ""
        return (
            rng.one(*EDGE_CASE_TEXTS, 'long "" ' * 900)
            if name == "SHNOTE"
            else rng.cell(0, 1, 1, 4) or ""
        )

    def format_csv_line(fields: list[str]) -> str:
        quote_all = rng.random() < 0.2
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quote_all or set(f) & set(',"') else f
            for f in fields
        )

    columns = [name for name in RECORD_VARIABLES[record_type] if rng.random() < 0.9]
    columns += rng.one([], [], ["x,y"], ["caseid", ""])
    columns += rng.choices(RECORD_VARIABLES[record_type], k=rng.one(0, 0, 1))
    if rng.random() < 0.5:
        rng.shuffle(columns)
    header = (
        rng.one("", "", "\N{ZERO WIDTH NO-BREAK SPACE}")
        + format_csv_line(columns)
        + rng.one(*[""] * 15, '"')
    )
    lines = [(1, header)] if rng.random() < 0.95 else [(0, header)]
    for line_no in rng.sample(range(2, 200), rng.one(0, 30, 30, 50)):
        line = format_csv_line([make_field(name) for name in columns])
        lines.append(
            (
                line_no,
                rng.one(
                    *[line] * 40,
                    "",
                    line + ",",
                    line + '"',
                    f'"a"b,{line}',
                    f' "a",{line}',
                    line[:5],
                ),
            )
        )
    return lines


def _generate_file_tables(rng: ArchiveDataGenerator) -> dict[str, list[dict]]:
    lines = []
    paths = {
        "README",
        "/data/x.",
        "/data/.csv",
        f"/data/{'9' * 19}.AA.REC01.csv",
        "/data/named/rec43.csv",
    }
    for survey_id, file_code in SURVEY_FILE_CODES.items():
        for record_type in RECORD_VARIABLES:
            folders = rng.one(
                *[["tables"]] * 5,
                ["updates"],
                ["tables", "updates"],
                ["tables", "tables/old"],
                ["other"],
                [],
            )
            for folder in folders:
                path = f"/data/{folder}/{survey_id}.{file_code}.{record_type}.{rng.one('csv', 'csv', 'CSV')}"
                lines += [
                    dict(survey_id=survey_id, path=path, line_no=n, line=text)
                    for n, text in _generate_file_lines(rng, record_type)
                ]
                paths.update(
                    rng.one(
                        [path],
                        [path],
                        [path],
                        [path, path.lower()],
                        [path.upper()],
                        [path + ".bak"],
                    )
                )
            paths.add(
                f"/data/named/{rng.one(file_code, file_code, file_code.lower())}.{record_type}.csv"
            )
        for folder in rng.sample(
            [survey_id, survey_id, f"{survey_id}/gps", f"0{survey_id}"], 2
        ):
            shapefile_stem = f"{file_code[:2]}GE{file_code[4]}{rng.one('0', '1', '3', '7', '8', 'A')}{rng.one('FL', 'fl', '')}"
            paths.add(
                f"/data/downloads/{folder}/{shapefile_stem}.{rng.one('shp', 'SHP', 'shp.xml')}"
            )
        paths.update(
            f"/data/specs/{code}.FlatRecordSpec.csv"
            for code in (file_code, f"{survey_id}.{file_code}")
        )
        paths.update(
            f"/data/downloads/{survey_id}/{file_name}"
            for file_name in rng.sample(["a.zip", "A.ZIP", "É.zip", "AAGE6.shp"], 2)
        )
        paths.add(
            rng.one(
                f"/data/tables/{survey_id}..REC01.csv",
                f"/data/tables/0{survey_id}.{file_code}.REC43.csv",
                f"/data/tables/{survey_id}.REC21.csv",
            )
        )

    def make_listing_entry(path: str) -> dict:
        entry_type = rng.one(*["file"] * 30, "directory")
        return dict(
            path=path,
            entry_type=entry_type,
            size_bytes=rng.one(*[9] * 8, 0, None),
            modified_at=rng.moment(),
        )

    return {
        "record_lines": lines,
        "file_listing": [make_listing_entry(path) for path in sorted(paths)],
    }


def _generate_metadata_tables(rng: ArchiveDataGenerator) -> dict[str, list[dict]]:
    def make_spec_entry() -> dict:
        survey_id = rng.choice(SURVEYS)
        record_type = rng.one(*RECORD_VARIABLES, *["REC43"] * 6, *["REC01"] * 3)
        variable = rng.choice(RECORD_VARIABLES[record_type])
        value_labels = [
            rng.one(
                None, *[dict(code=rng.cell(1, 2, 3), meaning=rng.choice(LABELS))] * 8
            )
            for _ in range(4)
        ]
        return dict(
            survey_id=survey_id,
            file_code=rng.one(
                *[f"{survey_id}.{SURVEY_FILE_CODES[survey_id]}"] * 9, "1.AAIR61", ""
            ),
            record_name=record_type,
            var_name=variable,
            item_type=rng.one(
                *(
                    ["IdItem", "JoinableItem"]
                    if "ID" in variable
                    else ["Item", "iditem"]
                ),
                None,
            ),
            label=rng.choice(LABELS),
            len=rng.one(1, 2, 15, None),
            value_labels=rng.one(None, [], value_labels, value_labels),
        )

    def make_flag_sheet_row() -> dict:
        survey_id = rng.choice(SURVEYS[:6])
        sheet = rng.one("reviewed", "reviewed", "earlier", "drugs", "other")
        variables = (
            "ML13A ML13B ML0 ml13a" if sheet == "drugs" else "H32A H32B H32Z h32c H32XX"
        ).split()
        return dict(
            sheet=sheet,
            survey_id=None if sheet == "earlier" else rng.one(*[survey_id] * 9, None),
            file_code=(
                SURVEY_FILE_CODES[survey_id]
                if sheet == "earlier"
                else rng.one(*[f"{survey_id}.{SURVEY_FILE_CODES[survey_id]}"] * 9, None)
            ),
            var_name=rng.one(*variables, None),
            label=rng.choice(LABELS[:-7] + LABELS[-5:-4]),
            full_treat=rng.choice(FLAGS),
            any_treat=rng.choice(FLAGS),
            note=rng.one(*EDGE_CASE_TEXTS, "", None),
        )

    return {
        "record_spec": rng.table(600, make_spec_entry),
        "flag_sheets": rng.table(160, make_flag_sheet_row),
    }


def _generate_geography_tables(rng: ArchiveDataGenerator) -> dict[str, list[dict]]:
    countries = [
        dict(iso3="XAB", short_name="Upper Aland", short_code="AA", endemic=False),
        dict(iso3="XAA", short_name="Aland", short_code="AA", endemic=True),
        dict(iso3="XBB", short_name=None, short_code="BB", endemic=True),
        dict(iso3="XCA", short_name="Céland", short_code="NA", endemic=False),
        dict(iso3="XCB", short_name="Lower Céland", short_code="NA", endemic=True),
        dict(iso3="XDD", short_name="Dland", short_code=None, endemic=True),
    ]

    def make_download_attempt() -> dict:
        survey_id = rng.one(*SURVEYS, *range(20, 32))
        file_name = rng.one("a.zip", "é.zip", "b.zip", None)
        return dict(
            survey_id=survey_id,
            country=rng.one("Aland", " aland", "CÉLAND", "", None),
            survey_years=rng.one(
                "2000",
                " 2008-09 ",
                "1999-02",
                "2008-2009",
                "2005-05",
                "2003 (draft)",
                "2008-009",
                "9" * 10,
                None,
            ),
            short_code=rng.one(*["AA"] * 5, "BB", "BB", "NA", "aa", None),
            info_url=rng.one("a", None),
            file_name=file_name,
            output_path=rng.one(
                None, *[f"/data/downloads/{survey_id}/{file_name}"] * 2
            ),
            fetched_at=rng.one(None, rng.moment()),
        )

    def make_indicator_row(file_name: str, line_no: int) -> dict:
        edge_cases = [
            "",
            "..",
            "NaN",
            "Infinity",
            "1e999",
            ".5",
            "5.",
            "1d",
            "0x1",
            " -2.5 ",
            "+1.2E+3",
            "0",
            "1\n",
        ]
        years = rng.sample(INDICATOR_YEARS, rng.one(1, 4, 12))
        yearly_values = {
            f"y{year}": rng.one(
                rng.choice(edge_cases), *[f"{rng.uniform(1, 99):.2f}"] * 2
            )
            for year in years
        }
        return dict(
            file_name=file_name,
            line_no=line_no,
            country_code=rng.one("XAA", "XAA", "XBB", "XCA", "xaa", None),
            **yearly_values,
        )

    file_names = [
        "GDPpercap.csv",
        "UrbanPop.csv",
        "DPT.csv",
        "DPT",
        "gdp.csv",
        "Literacy.CSV",
        "Roads.csv.csv",
    ]
    return {
        "countries": countries,
        "downloads": rng.table(90, make_download_attempt, copies=10),
        "indicators": [
            make_indicator_row(file_name, line_no)
            for file_name in file_names
            for line_no in range(1, 14)
        ],
    }


def _generate_geometry_tables(
    rng: ArchiveDataGenerator, listing: list[dict]
) -> dict[str, list[dict]]:
    """Generate points and polygons on a coarse grid, so that many points lie on edges and vertices."""
    shapefile_paths = [
        entry["path"] for entry in listing if entry["path"].lower().endswith(".shp")
    ]

    def make_point() -> dict:
        coordinates = {
            name: rng.one(*range(-1, 6), *range(4), 1.5, 2.5, None, 200)
            for name in ("longitude", "latitude")
        }
        return dict(
            survey_id=1,
            path=rng.choice(shapefile_paths),
            cluster=rng.one(1, 2, 5, 10, 5000, None),
            **coordinates,
        )

    def make_polygon() -> list:
        square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
        hole = [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
        concave = [[0, 0], [5, 0], [2, 2], [5, 5], [0, 4], [0, 0]]
        diamond = [[2, -1], [5, 2], [2, 5], [-1, 2], [2, -1]]
        return [
            ring[:: rng.one(1, -1)]
            for ring in rng.one([square, hole], [concave], [diamond], [hole])
        ]

    def make_boundary() -> dict:
        shapes = [("Polygon", make_polygon())] * 5 + [
            ("MultiPolygon", [make_polygon(), make_polygon()]),
            ("Point", [1, 1]),
        ]
        geometry_type, coordinates = rng.choice(shapes)
        geojson = json.dumps(
            {"type": geometry_type, "coordinates": coordinates}, indent=rng.one(None, 1)
        )
        geometry = rng.one(*[geojson] * 12, geojson[:-1], "", None)
        return dict(
            survey_id=rng.choice(SURVEYS),
            region=rng.one(1, 2, 3, 4, None),
            geometry=geometry,
        )

    return {
        "cluster_points": rng.table(120, make_point),
        "region_boundaries": rng.table(70, make_boundary),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = ArchiveDataGenerator(seed)
    tables = {
        **_generate_record_tables(rng),
        **_generate_file_tables(rng),
        **_generate_metadata_tables(rng),
        **_generate_geography_tables(rng),
    }
    return {**tables, **_generate_geometry_tables(rng, tables["file_listing"])}
