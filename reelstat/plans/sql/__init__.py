"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is a query over the views ``ratings``, ``movies``,
``rating_lines`` and ``movie_lines``. Lines ``-- uses: <fragment> [args]`` at
its top pull in shared common table expressions:

* ``splits`` - the development, validation, training and test sets
  (``dev``, ``validation``, ``train``, ``test``, ``train_mu``, ``dev_mu``);
* ``effects <source> <lam> <prefix>`` - the ordered effects fitted on
  ``<source>`` at penalty ``<lam>``: ``<prefix>_mu``, ``<prefix>_movie``,
  ``<prefix>_user``, ``<prefix>_genres``, ``<prefix>_year``;
* ``grid <source> <prefix>`` - the same for every penalty of the grid
  0, 0.25, ..., 10 at once (a ``lam`` column on every table);
* ``feed`` - parsed rating feed lines (``feed_parsed``, ``feed_valid``,
  ``feed_joined``); ``devfeed`` - development rows plus the feed;
* ``movie_lines`` - parsed catalogue lines (``ml_parsed``);
* ``current`` - the tables merged with both feeds (``catalogue``, ``current_joined``).

The SQL is written for clarity, not speed: it is the plain definition that
the Spark jobs are tested against.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = __name__


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def _strip_with(text: str) -> str:
    lines = [l for l in text.splitlines() if not l.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
    return body.strip().rstrip(",")


def _fragment(kind: str, args: list[str]) -> str:
    if kind == "splits":
        return _strip_with(_read("_splits.sql"))
    if kind == "effects":
        src, lam, prefix = args
        return _strip_with(_read("_effects.sql")).format(src=src, lam=lam, p=prefix)
    if kind == "grid":
        src, prefix = args
        return _strip_with(_read("_grid.sql")).format(src=src, p=prefix)
    if kind in ("feed", "devfeed", "movie_lines", "current"):
        return _strip_with(_read(f"_{kind}.sql"))
    raise ValueError(f"unknown SQL fragment {kind!r}")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(_PACKAGE).iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.startswith("_"):
            names.append(n[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete DuckDB query of job ``name``."""
    text = _read(f"{name}.sql")
    fragments = []
    body_lines = []
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- uses:"):
            parts = s[len("-- uses:"):].split()
            fragments.append(_fragment(parts[0], parts[1:]))
        elif s.startswith("--"):
            continue
        else:
            body_lines.append(line)
    body = "\n".join(body_lines).strip()
    if not fragments:
        return body
    if body.upper().startswith("SELECT") or body.startswith("("):
        return "WITH " + ",\n".join(fragments) + "\n" + body
    if body.upper().startswith("WITH "):
        body = body[5:]
    return "WITH " + ",\n".join(fragments) + ",\n" + body
