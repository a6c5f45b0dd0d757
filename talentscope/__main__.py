from talentscope.cli import main

main()
