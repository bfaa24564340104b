"""DataFrame operators over the validated country, airport and runway tables.

Unless stated otherwise, operators take the *validated* tables produced by
``tarmac.sources.loaders`` (``countries(code, name)``,
``airports(id, name, iata_code, iso_country)``,
``runways(id, airport_ref, surface, le_ident)``) and return lazy DataFrames.
"""
