"""DataFrame -> DataFrame operators: nested-data cleaning, match versions, team views, ratings."""
