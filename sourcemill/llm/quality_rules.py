"""Line-first quality rules, in DataFrame functions only.

Each line of a document is judged first: lines made of symbols or shouting, menus, and legal or web boilerplate fail.
Failed lines are removed, and a document that loses too much of its text that way is rejected. Before that, a document
is rejected that is very short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.llm.common import ASCII_SPACE, words

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
MOST_REMOVED_SHARE = 0.4
# A line fails when at least this many doubled marks (!! and ??), or symbols, make up at least this share of its characters.
LEAST_MARKS, MARKS_SHARE, SYMBOLS_SHARE = 3, 0.05, 0.1
# Symbols in ordinary use don't count: marks of headings, list items and emphasis, prices, numbers, percentages, "and", "less than".
ORDINARY = (
    r"^\s*(?:#{1,6}|[*>])\s|(?<![*\p{L}\p{N}])(\*{1,3})(?=[^\s*])([^*]*+)(?<=\S)\1(?![*\p{L}\p{N}])|[$#](?=\d)|(?<=\d)\s?%(?!%)|"
    r"(?<=[\p{L}\p{N}])\s?&\s?(?=[\p{L}\p{N}])|(?<=\s)[<>](?=\s)"
)
# Phrases of web and legal boilerplate, in lower case; a line fails when they make up at least half of it.
PHRASES = (
    r"(©|copyright )[^\n]{0,60}?(all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)|"
    # English
    r"all rights reserved|by (using|continuing)[^.\n]{0,60} (accept|agree to) (our|the) (cookie policy|privacy policy|terms of (use|service))|"
    r"cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)|(please )?enable javascript( (to|in) [^.\n]{0,40})?|"
    r"click here( for more( information)?)?|read more|(sign up|subscribe)( now| today)?( (for|to) (our|the) newsletter)?|"
    r"log ?in( or (sign up|register)| to (continue|comment|reply))?|skip to content|back to top|share this( (article|page|post|story))?|"
    r"follow us( on \p{L}+)?|powered by|"
    # German
    "alle rechte vorbehalten|cookie-richtlinien?|(alle )?cookies (akzeptieren|zulassen)|datenschutz(erklärung|hinweise|bestimmungen)|"
    "nutzungsbedingungen|impressum|javascript aktivieren|hier klicken|klicken sie hier|weiterlesen|mehr lesen|mehr erfahren|"
    "jetzt (registrieren|anmelden|abonnieren)|einloggen|zum inhalt springen|nach oben|(artikel|beitrag) teilen|folgen sie uns|folge uns|"
    # French
    "tous droits réservés|politique de (confidentialité|cookies)|(accepter|autoriser) (tous )?(les )?cookies|conditions (générales )?d['’]utilisation|"
    "mentions légales|activer javascript|cliquez ici|lire la suite|en savoir plus|inscrivez-vous|s['’]inscrire|se connecter|connectez-vous|"
    "s['’]abonner|abonnez-vous|aller au contenu|haut de page|partager cet article|suivez-nous|propulsé par|"
    # Spanish
    "todos los derechos reservados|política de (privacidad|cookies)|aceptar (todas )?(las )?cookies|(términos|condiciones) de (uso|servicio)|"
    "aviso legal|habilitar javascript|ha(ga|z) clic aquí|leer más|seguir leyendo|regístr(ate|ese)|iniciar sesión|suscríb(ete|ase)|"
    "(ir|saltar) al contenido|volver arriba|compartir este artículo|síguenos|desarrollado por"
)
BOILERPLATE = rf"(?<![\p{{L}}\p{{N}}])({PHRASES})(?![\p{{L}}\p{{N}}])"
# A menu in one line: three or more short entries with the same separator between them, which make up at least half of it.
# Quotation marks alternate, and so don't count; nor do middle dots within a word.
SEPARATORS = "|•›»«‹→>·\t"
SEPARATOR = r"([|•›»«‹→>\t]|(?<=\s)·(?=\s))"
ENTRY = r"\p{L}[^|•›»«‹→>·\t\n]{0,29}+"
MENU = rf"(?<![\p{{L}}\p{{N}}]){ENTRY}{SEPARATOR}(?:\s|\1)*+{ENTRY}(?:\1(?:\s|\1)*+{ENTRY})++"
# A menu with one entry a line: four or more lines in a row of up to four words and 30 characters, without punctuation.
# Blank lines may lie between them. List items that start with a mark or a number are no entries.
ENTRY_WORD = r"[^\s.!?:;,…。]++"
ENTRY_LINE = rf"(?=\p{{L}}[^\n]{{0,29}}(?:\n|\z)){ENTRY_WORD}(?:[^\S\n]++{ENTRY_WORD}){{0,3}}+[^\S\n]*+"
MENU_RUN = rf"\A(?:\s*+{ENTRY_LINE}(?:\n|\z)){{4,}}+|(?:\n\s*+{ENTRY_LINE}(?=\n|\z)){{4,}}+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def times(text: Column, part: str) -> Column:
    """How often ``part`` stands in a text."""
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def marks(text: Column, among: str = SYMBOLS) -> Column:
    return F.length(text) - F.length(F.translate(text, among, ""))


def mostly(line: Column, pattern: str) -> Column:
    """Whether what matches the pattern makes up at least half of a line."""
    return line.rlike(pattern) & (2 * F.length(F.trim(F.regexp_replace(line, pattern, ""))) <= F.length(F.trim(line)))


def line_fails(line: Column) -> Column:
    """The punctuation, navigation and boilerplate rules for one line."""

    def most(share: float) -> Column:
        return F.greatest(F.lit(LEAST_MARKS), F.length(line) * share)

    shouts = times(line, "!!") + times(line, "??")
    # The cheap test first: few lines need the costly one.
    symbolic = (marks(line) >= most(SYMBOLS_SHARE)) & (marks(F.regexp_replace(line, ORDINARY, "$2")) >= most(SYMBOLS_SHARE))
    menu = (marks(line, SEPARATORS) >= 2) & mostly(line, MENU)
    return symbolic | (shouts >= most(MARKS_SHARE)) | menu | mostly(F.lower(line), BOILERPLATE)


def repeated_words(hashes: Column) -> Column:
    """A column to select first: (hash, position) of each window of words, sorted, or an empty list if no window repeats."""
    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.array_sort(pairs)).otherwise(F.filter(pairs, lambda p: F.lit(False)))


def measured(documents: DataFrame) -> DataFrame:
    """Each row as ``row``, with the measures and the verdict beside it, so that no column name can clash."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    span = F.lit(WINDOW_WORDS)
    staged = (
        documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
        .withColumn("words", F.transform(words(text), lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "windows",
            F.when(F.col("n_words") >= span, F.transform(F.sequence(F.lit(1), F.size("words") - span + 1), lambda i: F.xxhash64(F.slice("words", i, span)))).otherwise(
                F.array().cast("array<bigint>")
            ),
        )
        .drop("words")
        .withColumn("sorted", repeated_words(F.col("windows")))
        .drop("windows")
    )

    def same_as(pair: Column, other: Column) -> Column:
        return F.coalesce(F.get("sorted", other)["hash"] == pair["hash"], F.lit(False))

    repeats = F.filter("sorted", lambda p, k: same_as(p, k - 1) | same_as(p, k + 1))
    starts = F.sort_array(F.transform(repeats, lambda p: p["at"].cast("long")))
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        starts, zero, lambda a, s: F.struct((a["total"] + s + span - F.greatest(s, a["end"])).alias("total"), (s + span).alias("end")), lambda a: a["total"]
    )
    judged = (
        staged.withColumn("n_repeat_words", covered)
        .drop("sorted")
        .withColumn("word_chars", F.length(F.translate(text, ASCII_SPACE, "")).cast("long"))
        .withColumn("n_symbols", marks(text).cast("long"))
        .withColumn("lines", F.split(text, "\n"))
        .withColumn("full_lines", F.filter("lines", lambda x: x.rlike("[^" + ASCII_SPACE + "]")))
        .withColumn("n_dup_lines", (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"))
        .withColumn("left_lines", F.filter(F.split(F.regexp_replace(text, MENU_RUN, ""), "\n"), lambda x: ~line_fails(x)))
        .withColumn("cleaned", F.array_join("left_lines", "\n"))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.length("cleaned") >= (1 - MOST_REMOVED_SHARE) * F.length(text)))
    )
    # Through a generator a later filter on the verdict stays above: pushed into the steps here, it would repeat them all.
    return judged.select("row", F.inline(F.array(F.struct("cleaned", *MEASURES))))


def quality_report(documents: DataFrame) -> DataFrame:
    """doc_id, the measures and the verdict of each whole document. A NULL text counts as empty, and fails."""
    return measured(documents.select("doc_id", "text")).select("row.doc_id", *MEASURES)


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; all columns stay, and ``n_chars`` follows the text if there is one."""
    kept = measured(documents).filter("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
