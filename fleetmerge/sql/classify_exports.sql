-- Section of each listed export by the file-name rules; empty sections dropped.
with listed as (
  select distinct split_part(path, '/', 1) as instance, split_part(path, '/', 2) as file_name
  from export_files
  where len(string_split(path, '/')) = 2
    and split_part(path, '/', 1) <> ''
    and ends_with(split_part(path, '/', 2), '.csv')
), based as (
  select *,
         case when regexp_matches(file_name, '^\.*[^.].*\.[^.]*$')
              then regexp_extract(file_name, '^(\.*[^.].*)\.[^.]*$', 1) else file_name end as base
  from listed
), parted as (
  select *,
         list_filter(
           list_transform(string_split(base, '-'),
             lambda x: regexp_replace(x, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
           lambda x: x <> '') as parts
  from based
), picked as (
  select *, len(parts) as n, parts[-1] as last,
         list_filter(parts, lambda x: regexp_matches(x, '[A-Za-z]')) as lettered
  from parted
), first_pick as (
  select *,
         case when regexp_full_match(last, '\p{Nd}{6,}') then (case when n >= 2 then parts[-2] else last end)
              else coalesce(lettered[-1], last) end as pick0
  from picked
), final_pick as (
  select *,
         case when regexp_full_match(pick0, '\p{Nd}+') then coalesce(lettered[-1], pick0) else pick0 end as pick
  from first_pick
), named as (
  select instance, file_name,
         case when n = 0 then substr(base, 1, 31)
              else substr(regexp_replace(pick, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 31) end as section
  from final_pick
)
select instance, file_name, section from named where section <> ''
