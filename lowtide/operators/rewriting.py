"""Rewrite text with a user-supplied language model."""

import logging
import pkgutil
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def call_model(prompt: Column, model: str) -> Column:
    """Return the model's response to each prompt, or null if the call fails, so a failure affects only one row.

    ``model`` is the ``package.module:function`` path of a function that maps a prompt to a response. Each task imports
    it once, so clients and credentials stay on the executors.
    """

    @F.pandas_udf("string")
    def reply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model_fn = pkgutil.resolve_name(model)

        def call_or_none(text: str) -> str | None:
            try:
                return model_fn(text) or None
            except Exception:
                logging.getLogger("lowtide").exception(
                    "The model %s failed on a prompt.", model
                )
                return None

        for prompts in batches:
            yield prompts.map(call_or_none)

    return reply.asNondeterministic()(prompt)
