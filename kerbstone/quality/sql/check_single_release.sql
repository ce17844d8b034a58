SELECT * EXCLUDE (release_tags) FROM {{release_conflicts}}
