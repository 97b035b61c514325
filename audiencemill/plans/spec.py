"""Extract configuration loaded from YAML: column selection, filter, join keys and renames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, replace
from importlib.resources import files
from pathlib import Path
from typing import Any

import yaml

CAMPAIGN_COUNTRIES = ("Netherlands", "United Kingdom")

_RULE_KEYS = ("original_name", "new_name")
_COLUMN_LIST_KEYS = ("clients_columns", "financials_columns", "dropped_columns")


@dataclass(frozen=True)
class ExtractSpec:
    """Configuration for one extract. Each field maps to a YAML key of the same name.

    An empty column list selects all columns, while an empty ``filter_values`` matches no
    rows. ``dropped_columns`` is applied last, so a renamed join key is retained.
    ``column_types`` applies to CSV inputs only: unless overridden there, join keys are read as
    ``bigint`` and all other columns as strings.
    """

    clients_table: str = "client_records"
    clients_key: str = "id"
    clients_columns: tuple[str, ...] = ()
    financials_table: str = "financial_records"
    financials_key: str = "id"
    financials_columns: tuple[str, ...] = ()
    filter_column: str = "country"
    filter_values: tuple[Any, ...] = ()
    renamed_columns: tuple[tuple[str | None, str | None], ...] = ()
    dropped_columns: tuple[str, ...] = ("id",)
    column_types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ExtractSpec:
        """Build a spec from a mapping.

        Unknown keys are rejected, because a misspelled column list key would export every column.
        """
        _reject_unknown_keys(
            config, [spec_field.name for spec_field in fields(cls)], "configuration key"
        )
        values = {key: value for key, value in config.items() if value is not None}
        for key in (*_COLUMN_LIST_KEYS, "filter_values", "renamed_columns"):
            if key in values:
                values[key] = _as_tuple(values[key], key)
        for key in _COLUMN_LIST_KEYS:
            if not all(isinstance(name, str) for name in values.get(key, ())):
                raise ValueError(f"{key} must list column names, not {values[key]}")
        values["renamed_columns"] = tuple(
            map(_parse_rename_rule, values.get("renamed_columns", ()))
        )
        return cls(**values)

    @classmethod
    def from_yaml(cls, *paths: str | Path) -> ExtractSpec:
        """Load a spec from one or more local YAML files. Later files override earlier keys."""
        return cls._from_texts(Path(path).read_text(encoding="utf-8") for path in paths)

    @classmethod
    def shipped(cls, *file_names: str) -> ExtractSpec:
        """Load a spec from YAML files bundled with this package."""
        config_dir = files("audiencemill") / "config"
        return cls._from_texts(
            (config_dir / name).read_text(encoding="utf-8") for name in file_names
        )

    @classmethod
    def _from_texts(cls, yaml_texts: Iterable[str]) -> ExtractSpec:
        config: dict[str, Any] = {}
        for text in yaml_texts:
            document = yaml.safe_load(text) or {}
            if not isinstance(document, dict):
                raise ValueError("A configuration file must hold keys and values")
            config.update(document)
        return cls.from_dict(config)

    def selecting(self, values: Iterable[Any]) -> ExtractSpec:
        """Return a copy with different filter values, typically countries."""
        return replace(self, filter_values=_as_tuple(values, "filter_values"))

    def also_keeping(
        self, clients: Iterable[str] = (), financials: Iterable[str] = ()
    ) -> ExtractSpec:
        """Return a copy with extra columns selected. A side that selects all is left unchanged."""
        return replace(
            self,
            clients_columns=self.clients_columns and (*self.clients_columns, *clients),
            financials_columns=self.financials_columns
            and (*self.financials_columns, *financials),
        )

    def csv_types(self) -> dict[str, str]:
        return {
            self.clients_key: "bigint",
            self.financials_key: "bigint",
            **self.column_types,
        }


def standard_spec(countries: Iterable[str] = CAMPAIGN_COUNTRIES) -> ExtractSpec:
    """Return the standard campaign spec: client emails with their wallet and card type."""
    spec = ExtractSpec.shipped("standard_columns.yaml", "standard_renames.yaml")
    return spec.selecting(countries)


def _as_tuple(values: Any, key: str) -> tuple:
    if isinstance(values, (str, Mapping)) or not isinstance(values, Iterable):
        raise ValueError(f"{key} must be a list, not {values!r}")
    return tuple(values)


def _parse_rename_rule(rule: Any) -> tuple[str | None, str | None]:
    if not isinstance(rule, Mapping):
        raise ValueError(f"A rename rule needs the keys {_RULE_KEYS}, not {rule!r}")
    _reject_unknown_keys(rule, _RULE_KEYS, "key in a rename rule")
    old_name, new_name = (rule.get(key) for key in _RULE_KEYS)
    return old_name, new_name


def _reject_unknown_keys(
    keys: Iterable[str], allowed_keys: Iterable[str], description: str
) -> None:
    unknown_keys = sorted(map(str, set(keys) - set(allowed_keys)))
    if unknown_keys:
        raise ValueError(
            f"Unknown {description}: {unknown_keys}; expected some of {sorted(allowed_keys)}"
        )
