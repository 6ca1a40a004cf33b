"""Column expressions for parsing file paths. Paths are not trimmed, unescaped or Unicode-normalized."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    day,
    format_string,
    hour,
    left,
    lit,
    lower,
    minute,
    month,
    regexp_replace,
    right,
    sha2,
    substring_index,
    when,
    year,
)

from pixloom import defaults


def is_image(
    path: Column, extensions: Sequence[str] = defaults.IMAGE_EXTENSIONS
) -> Column:
    """Return whether the path ends with one of the extensions (case-sensitive)."""
    return functools.reduce(
        operator.or_, (path.endswith(extension) for extension in extensions)
    )


def is_labelled_folder(folder: Column) -> Column:
    """Return whether this is a ``train`` folder, whose file names encode class labels."""
    return folder.endswith("/train")


def is_unlabelled_folder(folder: Column) -> Column:
    """Return whether this is a ``test`` folder, which contains files to classify."""
    return folder.endswith("/test")


def is_dataset_folder(folder: Column) -> Column:
    """Return whether this is a labelled or unlabelled dataset folder. Their subfolders do not match."""
    return is_labelled_folder(folder) | is_unlabelled_folder(folder)


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """Strip the last extension from a file name: ``cat.1.jpg`` becomes ``cat.1``, while ``.jpg`` is unchanged."""
    return regexp_replace(name, r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def name_label(
    name: Column,
    prefixes: Mapping[str, int] = defaults.LABEL_PREFIXES,
    default_label: int = defaults.OTHER_LABEL,
) -> Column:
    """Return the label of the first prefix that matches the name (case-insensitive), or ``default_label``."""
    lowercase_name = lower(name)
    matches = [
        when(lowercase_name.startswith(prefix.lower()), label)
        for prefix, label in prefixes.items()
    ]
    return coalesce(*matches, lit(default_label))


def parse_integer_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Return null on overflow or for any other text."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def folder_key(folder: Column) -> Column:
    """Build a short, readable, unique directory name for ``folder`` that is safe on any file system."""
    slug = right(regexp_replace(folder, "[^A-Za-z0-9]+", "-"), lit(80))
    fingerprint = left(sha2(folder, 256), lit(24))
    return regexp_replace(concat_ws("-", slug, fingerprint), "^-+", "")


def timestamped_file_name(timestamp: Column) -> Column:
    """Format a wall-clock time as ``submission_<yyyyMMddHHmm>.csv``, regardless of the session time zone."""
    fields = (
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        minute(timestamp),
    )
    return format_string("submission_%04d%02d%02d%02d%02d.csv", *fields)
