SELECT DISTINCT title, symbol FROM {{title_terms}} JOIN coin_aliases ON alias = term
