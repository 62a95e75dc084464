"""The warehouse jobs: staging, the star schema, reports, analytics and publishing."""
