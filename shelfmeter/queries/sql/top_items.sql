SELECT idsite, year, month,
       row_number() OVER (PARTITION BY idsite, year, month ORDER BY downloads DESC, views DESC, identifier)::INT
           AS position,
       identifier, downloads, views,
       downloads / nullif(sum(downloads) OVER (PARTITION BY idsite, year, month), 0) AS download_share
FROM usage_remapped_sum
WHERE identifier <> '' AND downloads + views > 0
QUALIFY position <= 10
