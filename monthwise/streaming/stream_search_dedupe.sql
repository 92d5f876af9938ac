SELECT * FROM {{search_interest_cleaned}}
