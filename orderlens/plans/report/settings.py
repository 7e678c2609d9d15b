"""The settings of the report job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.sources.feeds import STANDARD_CSV, CsvFormat, OnMalformed

_REQUIRED = object()


class SettingsError(ValueError):
    """A setting is missing or has the wrong type."""


@dataclass(frozen=True)
class ReportSettings:
    """Where the report job reads and writes, and how it reads."""

    items_path: str
    payments_path: str
    output_path: str
    csv: CsvFormat = STANDARD_CSV
    period: Period = REPORTING_YEAR
    on_malformed: OnMalformed = OnMalformed.FAIL
    app_name: str = "orderlens"

    def __post_init__(self) -> None:
        if self.on_malformed is OnMalformed.MARK:
            raise SettingsError(
                "the report job fails on malformed records; it cannot mark them"
            )

    @classmethod
    def from_mapping(cls, document: Mapping[str, Any]) -> ReportSettings:
        """Read nested settings, laid out as in ``config/report.example.yaml``."""

        def setting(name: str, kind: type, default: Any = _REQUIRED) -> Any:
            value: Any = document
            for part in name.split("."):
                value = value.get(part) if isinstance(value, Mapping) else None
            if value is None or value == "":
                if default is _REQUIRED:
                    raise SettingsError(f"the setting {name} is missing")
                return default
            if type(value) is not kind:
                raise SettingsError(
                    f"the setting {name} must be a {kind.__name__}, not {value!r}"
                )
            return value

        checks_all = setting("report.check_unused_fields", bool, True)
        return cls(
            items_path=setting("paths.pedidos", str),
            payments_path=setting("paths.pagamentos", str),
            output_path=setting("paths.output", str),
            csv=CsvFormat(
                compression=setting("file_options.pedidos_csv.compression", str),
                header=setting("file_options.pedidos_csv.header", bool),
                separator=setting("file_options.pedidos_csv.sep", str),
                locale=setting(
                    "file_options.pedidos_csv.locale", str, STANDARD_CSV.locale
                ),
                check_header=setting(
                    "file_options.pedidos_csv.check_header", bool, False
                ),
            ),
            period=Period.year(setting("report.year", int, REPORTING_YEAR.start.year)),
            on_malformed=OnMalformed.FAIL if checks_all else OnMalformed.FAIL_IF_USED,
            app_name=setting("spark.app_name", str, cls.app_name),
        )
