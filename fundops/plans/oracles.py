"""DuckDB SQL that states the result of some jobs independently, used to test them.

Each file in ``sql/`` is named for the job whose rows it computes and reads the
input tables as views under their own names. A first line ``-- uses: a, b``
names shared common table expressions from ``sql/cte/`` (each may use others);
they are put, in dependency order, into one ``WITH RECURSIVE`` clause ahead of
the query, so every assembled statement stands alone.
"""

from __future__ import annotations

from importlib import resources

_ROOT = resources.files("fundops.plans").joinpath("sql")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [x.strip() for x in first[len("-- uses:"):].split(",") if x.strip()]
    return []


def _cte_order(names: list[str]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _uses(_ROOT.joinpath("cte", f"{n}.sql").read_text()):
            visit(dep)
        order.append(n)

    for n in names:
        visit(n)
    return order


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- uses:")).strip()


def sql(name: str) -> str:
    text = _ROOT.joinpath(f"{name}.sql").read_text()
    ctes = [_body(_ROOT.joinpath("cte", f"{n}.sql").read_text()) for n in _cte_order(_uses(text))]
    main = _body(text)
    if not ctes:
        return main
    code = "\n".join(line for line in main.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:4].upper() == "WITH":
        # the query's own common table expressions follow the shared ones
        return "WITH RECURSIVE\n" + ",\n".join(ctes) + ",\n" + code[4:].lstrip()
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + main


def all_sql() -> dict[str, str]:
    return {p.name[:-4]: sql(p.name[:-4]) for p in _ROOT.iterdir() if p.name.endswith(".sql")}
