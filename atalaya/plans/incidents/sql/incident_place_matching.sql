SELECT * FROM matched_places
