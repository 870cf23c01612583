-- uses: pull_entries
select * from pull_entries
