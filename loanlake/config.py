"""The YAML configuration of the command line; ``examples/loanlake.yaml`` shows its keys."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Any

import yaml
from pyspark.sql import SparkSession

from loanlake.operators.links import Portal
from loanlake.plans.ingest import Ingest
from loanlake.plans.ledger import Ledger
from loanlake.plans.load import Outputs
from loanlake.profiles import (
    STANDARD_MAPPING,
    STANDARD_SCHEMA,
    SourceProfile,
    UnknownSource,
)
from loanlake.sinks.datasets import DatasetStore
from loanlake.sinks.landing import LandingZone
from loanlake.sinks.warehouse import build_table_from_config
from loanlake.sources.web import Fetcher
from loanlake.storage import read_document


@dataclass(frozen=True)
class SourceConfig:
    """Settings for one source, with its own entry overriding the top-level defaults.

    ``folder`` is the config file's directory, used to resolve relative schema and mapping paths.
    """

    settings: Mapping[str, Any] = field(repr=False)
    folder: str

    @classmethod
    def read(cls, location: str, source: str) -> SourceConfig:
        """Load the config for the first ``data_sources`` entry whose name matches ``source``."""
        try:
            raw_config = yaml.safe_load(read_document(location))
        except yaml.YAMLError as error:
            raise ValueError(f"{location} is not valid YAML: {error}") from error
        if not isinstance(raw_config, dict) or not isinstance(
            raw_config.get("data_sources"), list
        ):
            raise ValueError(f"{location} has no list of data_sources")
        entries = raw_config.pop("data_sources")
        for entry in entries:
            if entry.get("name") == source:
                return cls({**raw_config, **entry}, posixpath.dirname(location))
        raise UnknownSource(source, (str(entry.get("name")) for entry in entries))

    def required(self, key: str) -> Any:
        if not self.settings.get(key):
            raise ValueError(f"Source {self.settings['name']!r} has no setting {key!r}")
        return self.settings[key]

    def spark_settings(self) -> dict[str, Any]:
        return dict(self.settings.get("spark") or {})

    def profile(self) -> SourceProfile:
        schema = self._document("schema", STANDARD_SCHEMA)
        mapping = self._document("schema_mapper", STANDARD_MAPPING)
        return SourceProfile.from_documents(
            self.settings["name"], self.settings, schema, mapping
        )

    def _document(self, key: str, standard_document: str) -> str:
        location = self.required(key)
        if location == "standard":
            return standard_document
        is_uri = ":/" in location
        return read_document(
            location if is_uri else posixpath.join(self.folder, location)
        )

    def portal(self) -> Portal:
        return Portal(self.settings["name"], **self.required("portal"))

    def sign_in(self, fetcher: Fetcher) -> Fetcher:
        """Post the ``sign_in`` forms in order, expanding ``$NAME`` environment variables in fields."""
        for step in self.settings.get("sign_in") or ():
            form = {
                name: _expand_env_vars(str(value))
                for name, value in step["form"].items()
            }
            fetcher = fetcher.submit(step["url"], form)
        return fetcher

    def zone(self, spark: SparkSession) -> LandingZone:
        return LandingZone(spark, self.required("landing_zone"))

    def outputs(self, spark: SparkSession) -> Outputs:
        datasets = DatasetStore(spark, self.required("output_base_path"))
        return Outputs(datasets, build_table_from_config(spark, self.required("table")))

    def ingest(self, spark: SparkSession) -> Ingest:
        ledger = Ledger(spark, self.required("ledger"))
        n_batches = self.settings.get("batches", 1)
        return Ingest(
            self.profile(), self.zone(spark), self.outputs(spark), ledger, n_batches
        )


def _expand_env_vars(text: str) -> str:
    try:
        return Template(text).substitute(os.environ)
    except KeyError as error:
        raise ValueError(f"The environment variable {error} is not set") from error
