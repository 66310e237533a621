"""Ordered keyword rules that label a transaction with a profession and a category.

Every test asks whether a literal keyword is a substring of the case-folded
vendor or item text (so ``active`` also matches ``reactive``; ``r.i.s.`` and
``[ca]`` are plain text, not patterns). The first vendor rule whose keyword
occurs is final even when none of its item rules match; item rules are tried
in order and the first hit wins. The rules are data: pass another list to
change the taxonomy without touching the code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import casefold


@dataclass(frozen=True)
class ItemRule:
    keywords: tuple[str, ...]
    category: str
    profession: str | None = None  # overrides the vendor's profession when set


@dataclass(frozen=True)
class VendorRule:
    keyword: str
    profession: str | None
    items: tuple[ItemRule, ...] = field(default_factory=tuple)
    category: str | None = None  # fallback when no item rule matches


# Weapon item rules shared by the weapon shop and, without Unarmed and
# Commando, by world-drop loot: (keywords, category).
_WEAPON_ITEMS = (
    ItemRule(("carbine",), "Carbine"),
    ItemRule(("two-handed curved sword",), "Two Hand"),
    ItemRule(("curved sword",), "One Hand"),
    ItemRule(("rifle",), "Rifle"),
    ItemRule(("vibro knuckler",), "Unarmed"),
    ItemRule(("flame thrower", "flamethrower", "launcher pistol"), "Commando"),
    ItemRule(("pistol", "dl44 xt"), "Pistol"),
    ItemRule(("long vibro axe", "nightsister energy lance"), "Polearm"),
)
_LOOT_WEAPON_ITEMS = tuple(r for r in _WEAPON_ITEMS if r.category not in ("Unarmed", "Commando"))

# The sale taxonomy, in evaluation order: vendor keyword, profession, item
# rules (keywords -> category [, profession]), fallback category.
SALE_RULES: tuple[VendorRule, ...] = (
    VendorRule(
        "armor and vehicles",
        "Armorsmith",
        (
            ItemRule(("ab-1", "eta-1", "flare s swoop", "xj-6", "basilisk war droid"), "Vehicle", "Artisan"),
            ItemRule(("bone",), "Bone Armor"),
            ItemRule(("composite",), "Composite"),
            ItemRule(("psg", "personal shield"), "PSG"),
            ItemRule(("r.i.s.",), "RIS"),
            ItemRule(("tantel",), "Tantel"),
        ),
    ),
    VendorRule("buffbot", "Doctor", (), "Buff"),
    VendorRule("chef", "Chef", (), "Chef"),
    VendorRule("pets", "Bio-Engineer", (ItemRule(("egg",), "Incubation"),), "Pet"),
    VendorRule(
        "pharmaceuticals",
        None,
        (
            ItemRule(("active", "coagulant", "fear release", "scent", "tensile"), "BE Tissue", "Bio-Engineer"),
            ItemRule(("buff", "enhance"), "Buff Packs", "Doctor"),
            ItemRule(("small stimpack",), "Stimpack", "Doctor"),
            ItemRule(("hssiss",), "Dart", "Combat Medic"),
            ItemRule(("pet stimpack", "vitality"), "Stimpack", "Bio-Engineer"),
        ),
    ),
    VendorRule("resources", "Artisan", (), "Resources"),
    VendorRule("weapons", "Weaponsmith", _WEAPON_ITEMS),
    VendorRule(
        "world drops",
        "loot",
        (
            ItemRule(("[ca]", "[aa]"), "Tapes"),
            ItemRule(("crystal", "pearl"), "Crystal"),
            ItemRule(("geonosian power", "venom"), "Component"),
            ItemRule(("holocron",), "Misc"),
            ItemRule(("nightsister clothing",), "Schematic"),
            ItemRule(("schematic",), "Schematics"),
            ItemRule(("treasure map",), "Treasure Map"),
        )
        + _LOOT_WEAPON_ITEMS,
    ),
)

# The purchase taxonomy: item keyword -> category; the seller is ignored.
PURCHASE_RULES: tuple[ItemRule, ...] = (
    ItemRule(("geonosian power cube",), "Component"),
    ItemRule(("blood",), "Blood"),
    ItemRule(("aurilian plant",), "Aurilian"),
    ItemRule(("cpu>",), "Resources"),
)

_LABELS = "struct<profession:string,category:string>"


def _any(text: Column, keywords: Sequence[str]) -> Column:
    cond = None
    for kw in keywords:
        c = text.contains(F.lit(kw))
        cond = c if cond is None else (cond | c)
    return cond


def _labels(profession: str | None, category: str | None) -> Column:
    return F.struct(
        F.lit(profession).cast("string").alias("profession"),
        F.lit(category).cast("string").alias("category"),
    )


def classify_sale(
    vendor: Column, item: Column, rules: Sequence[VendorRule] = SALE_RULES, folded: bool = False
) -> Column:
    """``struct(profession, category)`` for a sale, as one JVM-side CASE chain.

    Pass ``folded=True`` with columns that are already case-folded and
    non-NULL; folding once in an earlier projection keeps the CASE chain small.

    The chain finds the place of the labels in a constant list. Building them in
    each branch makes generated code that is too long for the JVM to compile.
    """
    v = vendor if folded else casefold(F.coalesce(vendor, F.lit("")))
    i = item if folded else casefold(F.coalesce(item, F.lit("")))
    labels: list[tuple[str | None, str | None]] = [(None, None)]

    def place(profession: str | None, category: str | None) -> Column:
        labels.append((profession, category))
        return F.lit(len(labels) - 1)

    result = F.lit(0)
    for rule in reversed(rules):
        inner = place(rule.profession, rule.category)
        for ir in reversed(rule.items):
            prof = ir.profession if ir.profession is not None else rule.profession
            inner = F.when(_any(i, ir.keywords), place(prof, ir.category)).otherwise(inner)
        result = F.when(v.contains(F.lit(rule.keyword)), inner).otherwise(result)
    return F.get(F.array(*[_labels(*pair) for pair in labels]), result).cast(_LABELS)


def classify_purchase(item: Column, rules: Sequence[ItemRule] = PURCHASE_RULES, folded: bool = False) -> Column:
    """Category of an auction purchase from its item text alone."""
    i = item if folded else casefold(F.coalesce(item, F.lit("")))
    result = F.lit(None).cast("string")
    for ir in reversed(rules):
        result = F.when(_any(i, ir.keywords), F.lit(ir.category)).otherwise(result)
    return result
