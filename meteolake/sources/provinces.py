"""Province lookup tables, read from Parquet if available, with built-in defaults for Spain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.provinces import lookup_name
from meteolake.sources.filesystem import Location

# Official codes and names of Spain's provinces and autonomous cities.
PROVINCE_NAMES = {
    "01": "Araba/Álava",
    "02": "Albacete",
    "03": "Alicante/Alacant",
    "04": "Almería",
    "05": "Ávila",
    "06": "Badajoz",
    "07": "Balears, Illes",
    "08": "Barcelona",
    "09": "Burgos",
    "10": "Cáceres",
    "11": "Cádiz",
    "12": "Castellón/Castelló",
    "13": "Ciudad Real",
    "14": "Córdoba",
    "15": "Coruña, A",
    "16": "Cuenca",
    "17": "Girona",
    "18": "Granada",
    "19": "Guadalajara",
    "20": "Gipuzkoa",
    "21": "Huelva",
    "22": "Huesca",
    "23": "Jaén",
    "24": "León",
    "25": "Lleida",
    "26": "Rioja, La",
    "27": "Lugo",
    "28": "Madrid",
    "29": "Málaga",
    "30": "Murcia",
    "31": "Navarra",
    "32": "Ourense",
    "33": "Asturias",
    "34": "Palencia",
    "35": "Palmas, Las",
    "36": "Pontevedra",
    "37": "Salamanca",
    "38": "Santa Cruz de Tenerife",
    "39": "Cantabria",
    "40": "Segovia",
    "41": "Sevilla",
    "42": "Soria",
    "43": "Tarragona",
    "44": "Teruel",
    "45": "Toledo",
    "46": "Valencia/València",
    "47": "Valladolid",
    "48": "Bizkaia",
    "49": "Zamora",
    "50": "Zaragoza",
    "51": "Ceuta",
    "52": "Melilla",
}

# Alternative spellings that resolve to a province code, in addition to the official names.
OTHER_SPELLINGS = {
    "Álava": "01",
    "Illes Balears": "07",
    "Baleares": "07",
    "A Coruña": "15",
    "La Rioja": "26",
    "Las Palmas": "35",
    "Palmas (Las)": "35",
    "Sta. Cruz de Tenerife": "38",
}

# Preferred names mapped to the aliases used by other publications.
ALIASES = {
    "Alava": ["Araba/Álava"],
    "Alicante": ["Alicante/Alacant"],
    "Asturias": ["Asturias, Principado de"],
    "Ávila": ["Avila"],
    "Balears, Illes": ["Balears (Illes)", "Baleares Illes", "Balears Illes"],
    "Bizkaia": ["Vizcaya"],
    "Castellón": ["Castellón/Castelló", "Castellón de la Plana"],
    "Coruña, A": ["Coruña (La)", "Coruña (A)"],
    "Gipuzkoa": ["Guipúzcoa"],
    "Madrid": ["Madrid, Comunidad de"],
    "Murcia": ["Murcia, Región de"],
    "Navarra": ["Navarra, Comunidad Foral de"],
    "Palmas (Las)": ["Palmas, Las"],
    "Rioja, La": ["Rioja (La)"],
    "Valencia": ["Valencia/València", "Valencia\\València"],
}


@dataclass(frozen=True)
class ProvinceLookups:
    spark: SparkSession
    folder: str | None = None

    def names(self) -> DataFrame:
        """Return the lookup from province code (`codigo`) to display name (`nombre`)."""
        schema = "codigo string, nombre string"
        if self._has("provinces"):
            return self._read("provinces", schema)
        return self.spark.createDataFrame(list(PROVINCE_NAMES.items()), schema)

    def keys(self) -> DataFrame:
        """Return the lookup from normalized name (`lookup_name`) to province code (`codigo`)."""
        schema = "lookup_name string, codigo string"
        if self._has("province_keys"):
            return self._read("province_keys", schema)
        codes_by_name = {
            name: code for code, name in PROVINCE_NAMES.items()
        } | OTHER_SPELLINGS
        lookup_df = self.spark.createDataFrame(list(codes_by_name.items()), schema)
        return lookup_df.withColumn("lookup_name", lookup_name(F.col("lookup_name")))

    def aliases(self) -> DataFrame:
        """Return the lookup from each known `spelling` to its `preferred` name."""
        schema = "spelling string, preferred string"
        if self._has("province_aliases"):
            return self._read("province_aliases", schema)
        pairs = [
            (alias, name)
            for name, aliases in ALIASES.items()
            for alias in (name, *aliases)
        ]
        return self.spark.createDataFrame(pairs, schema)

    def _has(self, name: str) -> bool:
        return bool(self.folder) and Location(self.spark, self._path(name)).exists()

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
