"""Classification rules for ledger lines, held as data.

Patterns are SQL ``LIKE`` patterns where ``%`` is any text; text rules match
case-insensitively (``ILIKE``), code rules case-sensitively.  The first rule
that matches wins.  Patterns often use ``%`` in place of an accented letter;
nothing folds accents, so an unaccented spelling misses a pattern that needs
the accent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expense execution stage: (pattern on the stage text, stage type).
EXPENSE_STAGE_RULES = [
    ("%empenhadas%", "empenhado"),
    ("%liquidadas%", "liquidado"),
    ("%pagas%", "pago"),
    ("%restos%processados%", "restos_a_pagar"),
]
EXPENSE_STAGE_DEFAULT = "outro"

# Revenue type: (pattern on the stage text, revenue type).
REVENUE_TYPE_RULES = [
    ("%brutas%realizadas%", "receita_bruta"),
    ("%fundeb%", "deducao_fundeb"),
    ("%transfer%ncias%constitucionais%", "deducao_transferencias"),
    ("%dedu%", "outras_deducoes"),
]
REVENUE_TYPE_DEFAULT = "outro"

# A revenue stage is a deduction when it matches this pattern.
DEDUCTION_PATTERN = "%dedu%"

# Gross realised revenue stage; transfer lines need it, or a null standard stage.
GROSS_REALISED_PATTERN = "%Brutas%Realizadas%"

# Federal transfer programmes in rule order: (type, account-text patterns, account-code patterns).
TRANSFER_RULES = [
    (
        "FPM",
        ["%Fundo de Participa%o dos Munic%pios%FPM%", "%Cota-Parte do Fundo de Participa%o dos Munic%pios%"],
        ["1.1.7.1.1.51%"],
    ),
    (
        "FUNDEB",
        [
            "%FUNDEB%",
            "%Fundo de Manuten%o e Desenvolvimento da Educa%o B%sica%",
            "%Fundo de Manuten%o e Desenvolvimento do Ensino Fundamental%",
        ],
        ["1.1.7.2.4%"],
    ),
    ("SUS", ["%Sistema%nico de Sa%de%SUS%", "%Recursos do SUS%", "%Transfer%ncia%SUS%"], ["1.1.7.1.3.3%"]),
    ("ITR", ["%ITR%", "%Imposto sobre a Propriedade Territorial Rural%"], ["1.1.7.1.1.53%"]),
    ("IPI_EXPORTACAO", ["%IPI%Export%", "%Ressarcimento%Lei Kandir%"], ["1.1.7.1.1.52%"]),
    ("OUTRAS_FEDERAIS", ["%Transfer%ncias da Uni%o%", "%Transfer%ncias%Governo Federal%"], ["1.1.7.1%", "1.1.7.2%"]),
]
TRANSFER_TYPES = [t for t, _, _ in TRANSFER_RULES]

# Result labels that mean the candidate was elected.
ELECTED_RESULTS = ["eleito", "eleito por média", "eleito por qp"]


def like_by_parts(text: Column, pattern: str) -> Column:
    """``text LIKE pattern`` for a pattern whose only wildcard is ``%``, without a regular expression.

    The literal parts between the ``%`` signs must occur in order: the first
    as a prefix (unless the pattern starts with ``%``), the last as a suffix
    (unless it ends with ``%``), each middle part found by ``locate`` after
    the previous one.  Taking the earliest occurrence of each part is exact
    for such patterns, and a substring search is much cheaper per row than
    the backtracking regular expression LIKE compiles to.
    """
    parts = pattern.split("%")
    if len(parts) == 1:
        return text == F.lit(pattern)
    first, middle, last = parts[0], [p for p in parts[1:-1] if p], parts[-1]
    cond = text.startswith(first) if first else F.lit(True)
    end = F.lit(len(first) + 1)  # 1-based position just after the text matched so far
    for part in middle:
        # When an earlier part was not found, ``cond`` is already false, so its position need not be guarded.
        found = F.call_function("locate", F.lit(part), text, end)
        cond = cond & (found > 0)
        end = found + F.lit(len(part))
    if last:
        cond = cond & text.endswith(last) & (F.length(text) - F.lit(len(last)) + 1 >= end)
    return cond


def _ci_like(text: Column, pattern: str, lowered: bool) -> Column:
    # ILIKE is LIKE on lower-cased text and pattern; with ``lowered`` the text is already lower case.
    if not lowered:
        return text.ilike(pattern)
    p = pattern.lower()
    return like_by_parts(text, p) if "_" not in p and "\\" not in p else text.like(p)


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: str | None, lowered: bool = False) -> Column:
    """Label of the first case-insensitive pattern that ``text`` matches, else ``default``.

    Pass ``lowered=True`` with an already lower-cased column (computed once in
    an earlier projection) to avoid lower-casing the text once per pattern.
    """
    expr = None
    for pattern, label in rules:
        cond = F.coalesce(_ci_like(text, pattern, lowered), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def transfer_type(account_text: Column, account_code: Column, rules=TRANSFER_RULES, lowered: bool = False) -> Column:
    """Federal transfer programme of a revenue line: any text or code pattern of the first matching rule."""
    expr = None
    for label, text_patterns, code_patterns in rules:
        conds = [F.coalesce(_ci_like(account_text, p, lowered), F.lit(False)) for p in text_patterns]
        conds += [F.coalesce(account_code.like(p), F.lit(False)) for p in code_patterns]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
