"""Column expressions for an ad unit's ``bid_floors`` list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwright.functions.arrays import bind, deduplicate_by_field
from floorwright.functions.prices import cpm_number

INCLUDE = "INCLUDE"


def floor_entry(cpm: Column, countries: Column) -> Column:
    """Build the entry that sets ``cpm`` for ``countries``, which must be sorted and in their source spelling."""
    return F.struct(
        F.upper(countries[0]).alias("country_group_name"),
        cpm.alias("cpm"),
        F.struct(
            F.lit(INCLUDE).alias("type"),
            F.transform(countries, F.lower).alias("values"),
        ).alias("countries"),
    )


def entry_countries(entry: Column) -> Column:
    """Return the entry's non-null countries in lowercase, or an empty array if it has none."""
    return F.transform(
        F.array_compact(F.coalesce(entry["countries"]["values"], F.array())), F.lower
    )


def floors_by_country(bid_floors: Column) -> Column:
    """Resolve a floor list to a map from lowercase country to ``(entry_pos, cpm, country_group_name)``.

    Each country uses its first ``INCLUDE`` entry with a parseable CPM. A null list returns an empty map.
    """

    def to_map_entries(entry: Column, position: Column) -> Column:
        def pair_with_countries(floor: Column) -> Column:
            is_eligible = (entry["countries"]["type"] == INCLUDE) & floor[
                "cpm"
            ].isNotNull()
            pairs = F.transform(
                entry_countries(entry),
                lambda name: F.struct(name.alias("key"), floor.alias("value")),
            )
            return F.when(is_eligible, pairs).otherwise(F.array())

        cpm = cpm_number(entry["cpm"])
        group_name = entry["country_group_name"]
        floor = F.struct(
            position.alias("entry_pos"),
            cpm.alias("cpm"),
            group_name.alias("country_group_name"),
        )
        return bind(floor, pair_with_countries)

    return F.map_from_entries(
        deduplicate_by_field(
            F.flatten(F.transform(F.coalesce(bid_floors, F.array()), to_map_entries)),
            "key",
        )
    )


def floors_digest(bid_floors: Column) -> Column:
    """Hash the effective floors. Digests match if and only if every country has the same CPM, ignoring formatting."""
    # Adding zero normalizes -0.0 to 0.0.
    cpm_by_country = F.transform_values(
        floors_by_country(bid_floors), lambda _, floor: floor["cpm"] + 0.0
    )
    return F.sha2(F.to_json(cpm_by_country), 256)


def compare_floors(old: Column, new: Column) -> Column:
    """Map each country with a floor in either list to ``(old_cpm, new_cpm)``, using null for a missing floor."""
    return F.map_zip_with(
        floors_by_country(old),
        floors_by_country(new),
        lambda _, before, after: F.struct(
            before["cpm"].alias("old_cpm"), after["cpm"].alias("new_cpm")
        ),
    )


def differing_floors(old: Column, new: Column) -> Column:
    """Return the entries of `compare_floors` whose old and new CPMs differ."""
    return F.map_filter(
        compare_floors(old, new),
        lambda _, pair: ~pair["old_cpm"].eqNullSafe(pair["new_cpm"]),
    )
