"""Text normal forms for matching city names the way people type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Unicode NFC, edges trimmed, inner white space runs made one space,
    then full case folding (so "Groß" and "GROSS" agree).  Null stays null.

    Composition and folding use the ICU library that ships with Spark, so
    the expression runs inside the JVM.
    """
    nfc = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                          name, F.lit(False))
    spaced = F.regexp_replace(F.regexp_replace(nfc, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    folded = F.call_function("reflect", F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"),
                             spaced, F.lit(True))
    return F.when(name.isNotNull(), folded)
