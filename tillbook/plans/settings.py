"""Load report definitions from TOML, so adding a country or changing a rule needs no code change.

Each ``[[report]]`` table holds the fields of ``ReportSpec``. With ``extends`` it inherits from a built-in
report and specifies only the overrides. ``example_settings.toml`` shows both forms.
"""

import tomllib
from dataclasses import MISSING, fields, is_dataclass, replace
from decimal import Decimal
from importlib.resources import files
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from tillbook.plans.catalog import REPORTS
from tillbook.plans.spec import ReportSpec


class SettingsError(ValueError):
    """Raised when a settings file is invalid. The message identifies the offending key."""


def load_settings(path: str | None = None) -> list[ReportSpec]:
    """Load report specs from a settings file, or from the bundled example if no path is given."""
    file = Path(path) if path else files(__package__) / "example_settings.toml"
    return parse_settings(file.read_text(encoding="utf-8"))


def parse_settings(text: str) -> list[ReportSpec]:
    """Parse and validate report specs from a TOML string."""
    try:
        settings = tomllib.loads(text, parse_float=Decimal)
    except tomllib.TOMLDecodeError as error:
        raise SettingsError(f"not valid TOML: {error}") from error
    tables = settings.get("report")
    if set(settings) != {"report"} or not isinstance(tables, list) or not tables:
        raise SettingsError("expected one or more [[report]] tables and nothing else")
    specs = [
        _parse_report(table, f"report[{index}]") for index, table in enumerate(tables)
    ]
    if len({spec.name for spec in specs}) != len(specs):
        raise SettingsError("report names must differ")
    return specs


def _parse_report(table: Any, key: str) -> ReportSpec:
    if not isinstance(table, dict) or "extends" not in table:
        return _convert(table, ReportSpec, key)
    base = REPORTS[
        _convert(table["extends"], Literal[tuple(REPORTS)], f"{key}.extends")
    ]
    overrides = {name: value for name, value in table.items() if name != "extends"}
    spec = _convert(overrides, ReportSpec, key, base)
    if spec.country != base.country and (
        inherited := sorted({"country_name", "currency"} - set(overrides))
    ):
        raise SettingsError(
            f"{key} changes country, so it must also give {' and '.join(inherited)}"
        )
    if (
        spec.currency != base.currency
        and spec.rate.source == "fixed"
        and "per_usd" not in overrides.get("rate", {})
    ):
        raise SettingsError(
            f"{key} changes currency, so it must also give rate.per_usd or another rate.source"
        )
    return spec


def _convert(value: Any, target_type: Any, key: str, base: Any = None) -> Any:
    """Convert ``value`` to ``target_type``. A table overrides only the fields of ``base`` that it specifies."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin in (Union, UnionType):
        return _convert(
            value,
            next(option for option in type_args if option is not NoneType),
            key,
            base,
        )
    if origin is Literal:
        if not any(
            value == option and type(value) is type(option) for option in type_args
        ):
            raise SettingsError(
                f"{key} must be one of {', '.join(map(str, type_args))}, not {value!r}"
            )
        return value
    if origin is tuple:
        _require(isinstance(value, list), key, "a list", value)
        return tuple(
            _convert(item, type_args[0], f"{key}[{index}]")
            for index, item in enumerate(value)
        )
    if is_dataclass(target_type):
        _require(isinstance(value, dict), key, "a table", value)
        return _convert_table(value, target_type, key, base)
    if target_type is Decimal:
        _require(
            type(value) in (int, Decimal) and Decimal(value).is_finite(),
            key,
            "a number",
            value,
        )
        return Decimal(value)
    _require(type(value) is target_type, key, f"of type {target_type.__name__}", value)
    return value


def _convert_table(table: dict, target_type: Any, key: str, base: Any) -> Any:
    fields_by_name = {field.name: field for field in fields(target_type)}
    if unknown := sorted(set(table) - set(fields_by_name)):
        raise SettingsError(f"{key} has unknown keys: {', '.join(unknown)}")
    required = [
        name
        for name, field in fields_by_name.items()
        if field.default is MISSING and base is None
    ]
    if missing := [name for name in required if name not in table]:
        raise SettingsError(f"{key} lacks {', '.join(missing)}")
    values = {
        name: _convert(
            value, fields_by_name[name].type, f"{key}.{name}", getattr(base, name, None)
        )
        for name, value in table.items()
    }
    try:
        return target_type(**values) if base is None else replace(base, **values)
    except ValueError as error:
        raise SettingsError(f"{key}: {error}") from error


def _require(condition: bool, key: str, expected: str, value: Any) -> None:
    if not condition:
        raise SettingsError(f"{key} must be {expected}, not {value!r}")
