-- Each template's instance key: first '_'-part of the base name that starts with INS.
with catalog as (
  select distinct file_name from template_files
  where lower(file_name) like '%.docx' and not starts_with(file_name, '~$')
), based as (
  select file_name,
         case when regexp_matches(file_name, '^\.*[^.].*\.[^.]*$')
              then regexp_extract(file_name, '^(\.*[^.].*)\.[^.]*$', 1) else file_name end as base
  from catalog
)
select file_name, list_filter(string_split(base, '_'), lambda p: starts_with(p, 'INS'))[1] as key
from based
