SELECT idsite, year, month, idvisit, identifier, visitor_country, views, outlinks, downloads, conversions
FROM facts
