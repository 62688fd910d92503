"""Reference DuckDB queries for the presets, stored in each package's `sql` directory.

The queries favor clarity over scalability, and the tests compare the Spark jobs against them. They refer to
the extract's tables by name. The constant `25200000` is the seven-hour offset, in milliseconds, between UTC
and the default time zone.
"""

from importlib.resources import files

PACKAGES = ("bordereau.plans", "bordereau.jobs", "bordereau.streaming")


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Return a mapping of preset name to SQL for the given packages, defaulting to `PACKAGES`."""
    scripts = (
        script
        for package in packages or PACKAGES
        for script in (files(package) / "sql").iterdir()
    )
    return dict(
        sorted(
            (script.name.removesuffix(".sql"), script.read_text("utf-8"))
            for script in scripts
        )
    )
