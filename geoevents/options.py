"""The groups of options that several commands share, and the settings that they stand for."""

from __future__ import annotations

import dataclasses
import json
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from geoevents import __version__
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.operators.scoring import Weights
from geoevents.profiles import CITY_BOX, PROFILES, BoundingBox, EventProfile
from geoevents.sources.documents import FORMATS
from geoevents.sources.portal import UNLIMITED_ROWS, DEFAULT_PAGE_SIZE


def add_portal(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--api-base", help="a CKAN portal, e.g. https://host/api/3/action"
    )
    source.add_argument(
        "--recorded", help="folder with recorded portal_pulls and portal_pages"
    )
    command.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="of the pull"
    )


def add_paging(command: ArgumentParser) -> None:
    command.add_argument(
        "--limit", type=int, default=DEFAULT_PAGE_SIZE, help="records per page"
    )
    command.add_argument(
        "--max-rows",
        type=int,
        default=UNLIMITED_ROWS,
        help="a pull that is cut is reported",
    )
    command.add_argument("--filter", action="append", default=[], metavar="FIELD=VALUE")


def add_resource(command: ArgumentParser) -> None:
    command.add_argument("--resource-id", required=True)
    command.add_argument(
        "--raw-root", required=True, help="folder or bucket URI to land in"
    )
    command.add_argument(
        "--prefix", required=True, help="folder below the root, e.g. raw/crime"
    )


def add_box(command: ArgumentParser) -> None:
    for side, default in dataclasses.asdict(CITY_BOX).items():
        command.add_argument(f"--{side.replace('_', '-')}", type=float, default=default)


def box(options: Namespace) -> BoundingBox:
    return BoundingBox(
        options.min_lat, options.max_lat, options.min_lon, options.max_lon
    )


def add_cleaning(command: ArgumentParser) -> None:
    command.add_argument("--raw", required=True, help="file, folder or glob")
    command.add_argument("--out", required=True)
    command.add_argument(
        "--dataset", required=True, choices=[profile.name for profile in PROFILES]
    )
    command.add_argument("--sep", default=",", help="CSV separator")
    command.add_argument(
        "--date-format", action="append", default=[], help="e.g. yyyy/MM/dd"
    )
    add_box(command)


def profile(options: Namespace) -> EventProfile:
    preset = next(each for each in PROFILES if each.name == options.dataset)
    return dataclasses.replace(
        preset, box=box(options), extra_date_formats=tuple(options.date_format)
    )


def add_reader(command: ArgumentParser) -> None:
    command.add_argument(
        "--format", choices=(*FORMATS, "parquet"), help="by default, from the path"
    )
    command.add_argument(
        "--infer-types", action="store_true", help="read the code 007 as 7"
    )


def add_boroughs(command: ArgumentParser) -> None:
    command.add_argument(
        "--boroughs", required=True, help="GeoJSON file, folder or glob (WGS84)"
    )


def add_cell_size(command: ArgumentParser) -> None:
    command.add_argument("--bin-size-deg", type=float, default=CITY_GRID.size)


def add_optional_grid(command: ArgumentParser) -> None:
    command.add_argument(
        "--with-grid", "--with-hex", action="store_true", help="add square cells"
    )
    add_cell_size(command)


def optional_grid(options: Namespace) -> Grid | None:
    return Grid(options.bin_size_deg) if options.with_grid else None


def add_enriched_tables(command: ArgumentParser) -> None:
    for each in PROFILES:
        command.add_argument(f"--{each.name}", required=True, help="enriched table")
    add_boroughs(command)


def add_scoring(command: ArgumentParser) -> None:
    command.add_argument("--run-id", required=True)
    command.add_argument(
        "--code-version", default=__version__, help="to record in the ledger"
    )
    command.add_argument("--crime-weight", type=int, default=1)
    command.add_argument("--accident-weight", type=int, default=1)
    command.add_argument(
        "--severity-weight",
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=N",
    )


def weights(options: Namespace) -> Weights:
    by_severity = {
        severity: int(weight) for severity, weight in options.severity_weight
    }
    return Weights(options.crime_weight, options.accident_weight, by_severity)


def add_input_tables(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )


def add_score_table(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="the table of current scores")


def add_served_folder(command: ArgumentParser) -> None:
    command.add_argument("--served", required=True, help="the folder that clients read")


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def parse_keyword_arguments(
    function: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Read each NAME=VALUE as the type of that parameter. Settings like `Weights` are given as JSON."""
    hints = typing.get_type_hints(function)
    known = [name for name in hints if name not in ("spark", "data_dir", "return")]

    def parsed(name: str, text: str) -> object:
        if name not in known:
            raise SystemExit(
                f"{function.__name__} has no argument {name!r}; it takes {known}"
            )
        kind, *_ = typing.get_args(hints[name]) or [hints[name]]
        if dataclasses.is_dataclass(kind):
            return kind(**json.loads(text))
        return kind.fromisoformat(text) if issubclass(kind, date) else kind(text)

    return {name: parsed(name, text) for name, text in assignments}
