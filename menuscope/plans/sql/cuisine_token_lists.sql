SELECT url, cuisine, string_split(cuisine, ',') AS tokens,
       CAST(len(string_split(cuisine, ',')) AS INTEGER) AS n_tokens
FROM listings_raw
