"""Registry of reports and streaming jobs, and parsing of their command-line parameters."""

from __future__ import annotations

import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from types import ModuleType

from skyledger.plans.alerts import queries as alerts
from skyledger.plans.costs import queries as costs
from skyledger.plans.feeds import queries as feeds
from skyledger.plans.orders import queries as orders
from skyledger.plans.ownership import queries as ownership
from skyledger.plans.registry import queries as registry
from skyledger.plans.store import queries as store
from skyledger.plans.tracks import queries as tracks
from skyledger.plans.weather import queries as weather
from skyledger.streaming import queries as streams


def discover_entry_points(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` by name, excluding ``read_`` helpers."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
    }


REPORTS = discover_entry_points(
    feeds, registry, store, ownership, tracks, weather, orders, costs, alerts
)
STREAMS = discover_entry_points(streams)


def parse_settings(function: Callable, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, inferring types from the defaults.

    Durations are in seconds, dates and times in ISO format and lists in JSON. A dotted name such
    as ``plan.budget=900`` overrides one field of a dataclass parameter.
    """
    parameters = inspect.signature(function).parameters.values()
    arguments = {p.name: p.default for p in parameters if p.default is not p.empty}
    for setting in settings:
        key, _, raw_value = setting.partition("=")
        name, _, field = key.partition(".")
        if name not in arguments or (field and not hasattr(arguments[name], field)):
            raise ValueError(
                f"{function.__name__} has no {key!r}; it takes {list(arguments)}"
            )
        if field:
            overrides = {
                field: _parse_setting_value(getattr(arguments[name], field), raw_value)
            }
            arguments[name] = dataclasses.replace(arguments[name], **overrides)
        elif arguments[name] is None:
            param_type = typing.get_args(typing.get_type_hints(function)[name])[0]
            arguments[name] = (
                param_type.fromisoformat(raw_value)
                if param_type in (date, datetime)
                else raw_value
            )
        else:
            arguments[name] = _parse_setting_value(arguments[name], raw_value)
    return arguments


def _parse_setting_value(default: object, raw_value: str) -> object:
    match default:
        case str():
            return raw_value
        case bool() if raw_value in ("true", "false"):
            return raw_value == "true"
        case int() | float() if not isinstance(default, bool):
            return type(default)(raw_value)
        case Decimal():
            return Decimal(json.loads(raw_value, parse_float=str))
        case date() | time():
            return type(default).fromisoformat(raw_value)
        case timedelta():
            return timedelta(seconds=float(raw_value))
        case tuple() if default:
            return json.loads(raw_value)
    raise ValueError(f"{raw_value!r} cannot stand for a value like {default!r}")
